import pytest

from larder.llm.decontamination import BenchmarkIndex
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    make_documents,
    get_physical_plan,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (10, "One two three four five"),
    (2, "three four five six"),
    (3, "Émile"),
    (4, "..."),
    (5, None),
    (None, "item without id"),
]
ROWS = [
    (1, "😀 so: ONE, two_three\nfour five! Then more."),
    (2, "one two four five émile"),
    (3, "Émile ÉMILE and Émile"),
    (4, None),
    (5, ""),
    (None, "four five six"),
    (None, "clean"),
    (6, "one two three"),
    (6, "one two three"),
    (6, "same id"),
    (7, "an item without id"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS, **kwargs) -> BenchmarkIndex:
    items_df = create_local_df(spark, items, "item_id bigint, text string")
    return BenchmarkIndex(
        with_conflicting_columns(items_df, "window", "width"), n=3, **kwargs
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 300, 1 << 20])
def test_matches_are_independent_of_broadcast_threshold(
    spark, configure, max_broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    benchmark_index = make_benchmark(spark, max_broadcast_bytes=max_broadcast_bytes)
    report_df = benchmark_index.report(make_documents(spark, ROWS, "hash", "first"))
    assert get_physical_plan(report_df).count("BroadcastHashJoin") == {
        0: 0,
        300: 1,
    }.get(max_broadcast_bytes, 2)
    assert not uses_python_udf(report_df)
    assert to_multiset(report_df) == to_multiset(
        [
            (1, 9, 5, [2, 10], [(2, 7)]),
            (2, 5, 0, [], []),
            (3, 4, 3, [3], [(0, 2), (3, 4)]),
            (4, 0, 0, [], []),
            (5, 0, 0, [], []),
            (None, 3, 3, [2], [(0, 3)]),
            (None, 1, 0, [], []),
            (6, 3, 3, [10], [(0, 3)]),
            (6, 3, 3, [10], [(0, 3)]),
            (6, 2, 0, [], []),
            (7, 4, 3, [], [(1, 4)]),
        ]
    )


def test_contaminated_documents_are_removed(spark):
    docs_df = make_documents(spark, ROWS)
    clean_df = make_benchmark(spark).remove_documents(docs_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        ROWS[i] for i in (1, 3, 4, 6, 9)
    )


def test_contaminated_spans_are_removed(spark):
    docs_df = make_documents(spark, ROWS, "word_spans")
    clean_df = make_benchmark(spark).remove_spans(docs_df, filler="#")
    redacted_texts = {
        0: "😀 so: #! Then more.",
        2: "# and #",
        5: "#",
        7: "#",
        8: "#",
        10: "an #",
    }
    expected = [
        (doc_id, redacted_texts.get(i, text)) for i, (doc_id, text) in enumerate(ROWS)
    ]
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)


def test_very_long_document_is_fully_scanned(spark):
    clean_prefix = random_text(1, 150_000)
    docs_df = make_documents(spark, [(1, clean_prefix + " one two three x" * 10_000)])
    benchmark_index = make_benchmark(spark)
    assert benchmark_index.report(docs_df).first()[:4] == (1, 190_000, 30_000, [10])
    assert (
        benchmark_index.remove_spans(docs_df).first().text
        == clean_prefix + "  x" * 10_000
    )


def test_empty_tables(spark):
    assert make_benchmark(spark, []).remove_documents(
        make_documents(spark, ROWS)
    ).count() == len(ROWS)
    assert make_benchmark(spark).report(make_documents(spark, [])).collect() == []
    assert make_benchmark(spark).remove_spans(make_documents(spark, [])).collect() == []
