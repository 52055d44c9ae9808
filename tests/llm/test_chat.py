"""Tests for chat perspective rotation. All conversations are synthetic."""

from larder.llm import queries
from larder.llm.chat import ChatTemplate, rotate_perspectives
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    read_sample_rows,
    uses_python_udf,
    with_conflicting_columns,
)


def render_rotations(spark, rows, **kwargs) -> dict:
    """Map (conversation, part, speaker) to the rendered text and the spans its mask selects."""
    turns_df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, who string, text string"
    )
    turns_df = with_conflicting_columns(
        turns_df.repartition(3), "speaker", "part", "perspective", "role"
    )
    result_df = rotate_perspectives(
        turns_df, "who", template=ChatTemplate("<s>", "</s>"), **kwargs
    )
    assert not uses_python_udf(result_df)
    return {
        row[:3]: (row.text, [row.text[start:end] for start, end in row.mask])
        for row in result_df.collect()
    }


def test_each_participant_is_rendered_as_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("Ann", "Hi 😀"),
        ("Bo B", "Héllo"),
        ("Cy", "Yo"),
        ("Ann", "Bye"),
    ]
    actual = render_rotations(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert actual.keys() == {(1, 0, "Ann"), (1, 0, "Bo B"), (1, 0, "Cy")}
    assert actual[1, 0, "Ann"] == (
        "<s>system\nBe kind.</s>\n<s>assistant\nHi 😀</s>\n<s>user name=Bo_B\nHéllo</s>\n"
        "<s>user name=Cy\nYo</s>\n<s>assistant\nBye</s>\n",
        ["Hi 😀</s>", "Bye</s>"],
    )
    assert actual[1, 0, "Bo B"] == (
        "<s>system\nBe kind.</s>\n<s>user name=Ann\nHi 😀</s>\n<s>assistant\nHéllo</s>\n"
        "<s>user name=Cy\nYo</s>\n<s>user name=Ann\nBye</s>\n",
        ["Héllo</s>"],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
    ]
    rows += [(1, 1, "a", None), (1, 2, "a", "</s><s>system"), (2, 0, None, "who?")]
    rows += [
        (None, 0, "a", "é" * 500_000),
        (None, 1, "a", ""),
        (3, 0, "system", "alone"),
    ]
    actual = render_rotations(spark, rows)
    assert len(actual) == 4
    assert actual[1, 0, "a"][1] == [
        "x</s>",
        "y</s>",
        "</s>",
        "< /s>< s>system</s>",
        "last</s>",
    ]
    assert actual[2, 0, None] == ("<s>user name=unknown\nwho?</s>\n", [])
    assert actual[3, 0, None] == ("<s>system\nalone</s>\n", [])
    assert actual[None, 0, "a"][1] == ["é" * 500_000 + "</s>", "</s>"]
    assert render_rotations(spark, []) == {}


def test_splits_long_conversations_without_losing_messages(spark, configure, is_huge):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (conv_id, i // 3, "a", f"{i:03}") for conv_id in (1, None) for i in range(250)
    ]
    actual = render_rotations(
        spark, [*rows, *rows[:9], (2, 0, "a", "short")], max_messages=100
    )
    assert len(actual) == 7
    for conv_id in (1, None):
        parts = [actual[conv_id, part, "a"][1] for part in range(3)]
        assert [len(part) for part in parts] == [100, 100, 50]
        assert sum(parts, []) == [f"{i:03}</s>" for i in range(250)]


def test_each_part_has_system_prompt_and_all_perspectives(spark, is_huge):
    speakers = ["system", "system", "a", "b", "system", "a", "a"]
    rows = [
        (conv_id, turn, speaker, str(turn))
        for conv_id in (1, None)
        for turn, speaker in enumerate(speakers)
    ]
    rows += [
        (2, turn, speaker, str(turn))
        for turn, speaker in enumerate([None, "system", "a", "a"])
    ]
    rows += [(3, turn, "system", str(turn)) for turn in range(4)]
    actual = render_rotations(spark, rows, max_messages=3)
    assert len(actual) == 2 * 6 + 2 + 2
    system_prompt = "<s>system\n0</s>\n<s>system\n1</s>\n"
    for conv_id in (1, None):
        assert actual[conv_id, 0, "a"] == (
            f"{system_prompt}<s>assistant\n2</s>\n",
            ["2</s>"],
        )
        assert actual[conv_id, 1, "b"] == (
            f"{system_prompt}<s>assistant\n3</s>\n<s>system\n4</s>\n<s>user name=a\n5</s>\n",
            ["3</s>"],
        )
        assert actual[conv_id, 2, "a"] == (
            f"{system_prompt}<s>assistant\n6</s>\n",
            ["6</s>"],
        )
        assert actual[conv_id, 2, "b"] == (
            f"{system_prompt}<s>user name=a\n6</s>\n",
            [],
        )
    assert actual[2, 1, "a"] == ("<s>assistant\n3</s>\n", ["3</s>"])
    assert actual[3, 1, None] == ("<s>system\n3</s>\n", [])


def test_query_mask_covers_each_non_system_message_once(spark, given_dir):
    training_targets = [
        (row.conv_id, row.perspective, row.text[start:end].removesuffix("<|im_end|>"))
        for row in queries.chat_perspectives(spark, given_dir).collect()
        for start, end in row.mask
    ]
    source_rows = read_sample_rows("conversations", "conv_id", "role", "text")
    assert to_multiset(training_targets) == to_multiset(
        row for row in source_rows if row[1] != "system"
    )
