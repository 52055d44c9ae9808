from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from larder.llm import language, queries
from larder.llm.corpus import read_table
from larder.llm.kernels.crf import CRFModel
from larder.llm.language import LanguageModel
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    make_documents,
    read_sample_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


@pytest.fixture(scope="module")
def model(spark, given_dir):
    train_df = read_table(spark, given_dir, "documents").filter(~queries.in_fold(4, 2))
    return LanguageModel.fit(with_conflicting_columns(train_df, "label", "rank"))


@pytest.fixture(scope="module")
def unseen():
    """Return the words of the longest held-out document for each language."""
    rows = sorted(read_sample_rows("documents", "n_chars", "doc_id", "lang", "text"))
    return {
        lang: text.split()
        for _, doc_id, lang, text in rows
        if crc32(str(doc_id).encode()) % 4 == 2
    }


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    potentials = rng.random((11, 3))
    crf = CRFModel(None, None, rng.normal(size=(3, 3)))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        weights = potentials[positions, paths].prod(axis=1)
        weights *= np.exp(crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.marginals(potentials, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_segments_multilingual_text_by_language(spark, model, unseen):
    runs = [("de", 30), ("en", 70), ("fr", 30), ("es", 30)]
    segment_texts = [" ".join(unseen[lang][20 : 20 + count]) for lang, count in runs]
    (actual,) = model.identify(
        make_documents(spark, [(1, "😀 " + " ".join(segment_texts))])
    ).collect()
    assert [segment.lang for segment in actual.segments] == [lang for lang, _ in runs]
    expected_ends = np.cumsum([len(text) + 1 for text in segment_texts]) + 1
    assert [segment.end for segment in actual.segments] == pytest.approx(
        expected_ends, abs=15
    )
    assert actual.segments[0].start == 2
    assert (actual.lang_pred, actual.score) == ("en", pytest.approx(70 / 160, abs=0.03))
    assert (model.field.transitions.argmax(axis=1) == range(4)).all()


def test_handles_edge_case_rows(spark, model, unseen):
    german, french = (" ".join(unseen[lang][20:120]) + " " for lang in ("de", "fr"))
    rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ² ́ ?!", "und"),
        (None, french, "fr"),
    ]
    rows += [
        (4, german, "de"),
        (4, german, "de"),
        (5, german * 300 + french * 700, "fr"),
    ]
    docs_df = make_documents(
        spark, [row[:2] for row in rows] + [(6, "語" * 50_000)], "lang", "lang_pred"
    )
    actual = model.identify(docs_df).collect()
    assert to_multiset(row[:2] for row in actual if row.doc_id != 6) == to_multiset(
        row[::2] for row in rows
    )
    for row in actual:
        is_known = row.lang_pred in model.languages
        assert is_known == (row.doc_id not in (1, 2, 3))
        assert is_known == (0 < row.score <= 1) == bool(row.segments)
    assert model.identify(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], "und"),
        ([("a word", None), (None, "xx"), ("12", "yy"), ("a word", "zz")], "zz"),
    ],
)
def test_fit_with_zero_or_one_language(spark, examples, expected):
    model = LanguageModel.fit(
        create_local_df(spark, examples, "text string, lang string"), steps=3
    )
    assert (
        model.identify(make_documents(spark, [(1, "any text")])).first().lang_pred
        == expected
    )


def test_training_sample_is_deduplicated_before_limit(spark, monkeypatch):
    samples = []
    original_excerpts = language._excerpts

    def spy_excerpts(*args):
        samples.append(original_excerpts(*args))
        return samples[-1]

    monkeypatch.setattr(language, "_excerpts", spy_excerpts)
    # Synthetic texts with a dummy language code.
    rows = [(random_text(seed, 10), "xx") for seed in range(40)]
    duplicates_df = spark.range(5_000).crossJoin(
        create_local_df(spark, rows, "text string, lang string")
    )
    LanguageModel.fit(duplicates_df, max_examples=30, steps=1)
    assert len(set(samples[0]["text"].to_pylist())) == samples[0].num_rows == 30


def test_query_is_accurate_on_held_out_documents(spark):
    languages = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    predictions = queries.language_labels(spark, sample_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
