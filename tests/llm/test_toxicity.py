import random
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.corpus import read_table
from larder.llm.kernels.factorization import FactorizationMachine
from larder.llm.toxicity import ToxicityModel
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    make_documents,
    read_sample_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

# Synthetic placeholders for insults and group names.
INSULTS = ["zwyx", "snerk", "vulp"]
GROUPS = ["zorans", "quibs", "mellits"]


def fit_model(spark, examples, extra_labels=(), **kwargs) -> ToxicityModel:
    docs_df = make_documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)],
        "toxic",
        "label",
    )
    labels = [
        *((doc_id, label) for doc_id, (_, label) in enumerate(examples)),
        *extra_labels,
    ]
    labels = with_conflicting_columns(
        create_local_df(spark, labels, "doc_id bigint, toxic int"), "text"
    )
    return ToxicityModel.fit(docs_df, labels, **kwargs)


def score_texts(spark, model, texts) -> list[float]:
    scored_df = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_logit_includes_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(-1.0, rng.normal(size=5), rng.normal(size=(5, 3)))
    interactions = sum(
        fm.factors[a] @ fm.factors[b] for a, b in [(0, 2), (0, 4), (2, 4)]
    )
    logits = np.array([-1, -1 + fm.weights[[0, 2, 4]].sum() + interactions])
    probabilities, _ = fm.predict(np.array([0, 2, 4]), np.array([0, 0, 3]))
    assert probabilities == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_toxicity_from_insult_and_group_cooccurrence(spark):
    """Two insults or two groups are non-toxic here, so the classes are not linearly separable."""
    rng = random.Random(1)

    def make_example(seed: int) -> tuple[str, int]:
        first, second = rng.sample(INSULTS + GROUPS, 2)
        text = f"the {random_text(seed, 6)} {first} and {random_text(-seed - 5000, 6)} {second}"
        return text, int((first in INSULTS) != (second in INSULTS))

    model = fit_model(
        spark, [make_example(seed) for seed in range(900)], max_examples=800
    )
    texts, labels = zip(*(make_example(seed) for seed in range(1000, 1200)))
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.7) == labels) >= 0.97
    )


def test_learns_interactions_with_large_vocabulary_and_duplicates(spark):
    """Each insult and group appears in toxic texts at the base rate, so none is predictive alone."""
    rng = random.Random(1)
    vocabulary = random_text(1, 12_000).split()

    def make_examples(repeats: int) -> list[tuple[str, int]]:
        return [
            (
                " ".join([a, *rng.sample(vocabulary, 12), b]),
                int((a in INSULTS) != (b in INSULTS)),
            )
            for a, b in [*permutations(INSULTS + GROUPS, 2)] * repeats
        ]

    model = fit_model(spark, make_examples(150) + [(random_text(2, 5_000), 0)] * 300)
    texts, labels = zip(*make_examples(10))
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.7) == labels) >= 0.97
    )
    assert len(model.terms) > 30_000


def test_duplicate_examples_do_not_change_model(spark):
    examples = [
        (f"{random_text(i, 12)} {'zwyx' * (i % 4 == 0)}", int(i % 4 == 0))
        for i in range(80)
    ]
    texts = [text for text, _ in examples]
    baseline, with_duplicates = (
        fit_model(spark, examples + examples[:2] * n, max_examples=60) for n in (0, 500)
    )
    assert score_texts(spark, with_duplicates, texts) == score_texts(
        spark, baseline, texts
    )


def test_trains_on_every_example_regardless_of_batch_count(spark, monkeypatch):
    monkeypatch.setattr("larder.llm.kernels.factorization._OCCURRENCES_PER_STEP", 2)
    model = fit_model(
        spark, [(f"w{i}", i % 2) for i in range(600)], penalty=0, dropout=0
    )
    assert np.count_nonzero(model.machine.weights) == 600


def test_handles_edge_case_rows(spark):
    examples = [
        (f"{random_text(i, 12)} {'zwyx' * (i % 4 == 0)}", int(i % 4 == 0))
        for i in range(80)
    ]
    examples += [(None, 0), ("", 0), ("zwyx unlabelled", None)]
    model = fit_model(spark, examples, [(0, 0), (1, 0), (None, 1), (999, 1)])
    long_text = random_text(500, 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "fine"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = make_documents(
        spark, [*clean_rows, (4, "ZWYX!"), (None, "zwyx"), (5, long_text + " zwyx")]
    )
    clean_df = model.remove_toxic(docs_df, 0.7)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert model.remove_toxic(make_documents(spark, []), 0.7).collect() == []


def test_fit_with_empty_or_all_negative_training_set(spark):
    assert score_texts(spark, fit_model(spark, []), [None, "any text"]) == [0.5, 0.5]
    assert (
        max(
            score_texts(
                spark, fit_model(spark, [("fine", 0)] * 5), [None, "fine", "other"]
            )
        )
        < 0.5
    )


def test_query_precision_and_recall_on_held_out_documents(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    predictions = queries.toxicity_scores(spark, sample_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.88
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, given_dir, tmp_path):
    flipped_label = F.when(queries.in_fold(3, 1), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, given_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, given_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_df, baseline_df = (
        queries.toxicity_scores(spark, str(data_dir))
        for data_dir in (tmp_path, given_dir)
    )
    assert to_multiset(flipped_df) == to_multiset(baseline_df)
