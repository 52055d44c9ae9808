import numpy as np
import pytest

import corpus_pipeline
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)


def write_corpus(spark, output_dir, rows, labels, benchmark_items) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    with_conflicting_columns(create_local_df(spark, rows, schema)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_df = create_local_df(spark, benchmark_items, "item_id int, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Capture each pipeline stage's input DataFrame, keyed by stage name."""
    stage_inputs = {}

    def capture_input(name, stage):
        return lambda spark, docs_df, sf_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), sf_dir
        )

    stages = [
        (name, capture_input(name, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_applies_every_stage_and_preserves_clean_rows(spark, tmp_path, inputs):
    # "zwyx" is a placeholder insult, and the email address is fictitious.
    toxic = [(doc_id, f"{random_text(doc_id, 30)} zwyx") for doc_id in range(20)]
    clean = [(doc_id, random_text(doc_id, 60)) for doc_id in range(20, 70)]
    clean += [
        (70, None),
        (71, ""),
        (None, random_text(72, 30)),
        (20, "same id"),
        (73, random_text(73, 30_000)),
    ]
    duplicates = [clean[0], (80, clean[1][1]), (81, clean[2][1] + " more")]
    contaminated_row = (90, f"{random_text(90, 40)} {random_text(91, 12)}")
    pii_row = (92, "write to jo@example.org now")
    labels = [(doc_id, int(doc_id < 15)) for doc_id in (*range(15), *range(20, 60))]
    rows = [*toxic, *clean, *duplicates, contaminated_row, pii_row]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, random_text(91, 12))])
    )

    assert [docs_df.count() - len(clean) for docs_df in inputs.values()] == [
        25,
        5,
        2,
        1,
        1,
    ]
    assert all(
        docs_df.dtypes == inputs["toxicity"].dtypes for docs_df in inputs.values()
    )
    doc_ids, texts = zip(*clean, (92, "write to [EMAIL] now"))
    expected = [
        (doc_id, start, np.array(token_ids[start : start + 2048], "<u4").tobytes())
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts, 0))
        for start in range(0, len(token_ids), 2048)
    ]
    assert to_multiset(packed_df.select("doc_id", "start", "ids")) == to_multiset(
        expected
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
