"""Word-level and document-level language identification, including for mixed-language text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and
lexicon membership, and each language switch by a learned transition weight. Corpora only have
document-level labels, so it trains on synthetic code-switched text spliced from spans of words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.kernels.batches import (
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
    split_batches,
)
from larder.llm.kernels.crf import Features, CRFModel, Lexicon, fit_crf
from larder.llm.kernels.hashing import TokenizedTexts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTERS_AND_MARKS = "LM"
_MAX_BATCH_LABEL_BYTES = 6 << 20
_EXCERPT_CHARS = 600
_MERGE_GROUPS = 64
_SEQUENCES_PER_STEP = 96
_SEQUENCE_WORDS = 32
_RESULT_SCHEMA = (
    "doc_id bigint, lang_pred string, score double,"
    " segments array<struct<lang: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier: the sorted languages, their lexicons and the CRF that tags words."""

    languages: list[str]
    lexicon: Lexicon
    field: CRFModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        lexicon_words: int = 1_000,
        max_examples: int = 2_000,
        switch_rate: float = 0.05,
        steps: int = 120,
        seed: int = 1,
    ) -> "LanguageModel":
        """Train on the documents (text, lang) that have a language and at least one letter.

        Each language's lexicon holds its `lexicon_words` most frequent words, counted over the full
        text of all its documents. The weights are fitted on a deterministic sample: a 600-character
        excerpt from each of at most `max_examples` distinct texts, split evenly across languages.
        In the synthetic sequences, each word starts a new span with probability `switch_rate`.

        If there are no usable documents, the model predicts `und` for every text.
        """
        examples = documents.select("lang", "text").dropna().filter(_has_letter())
        distinct_counts = examples.groupBy("lang").agg(
            F.count_distinct(F.xxhash64("text"))
        )
        sizes = dict(sorted(distinct_counts.take(MAX_LANGUAGES + 1)))
        languages = list(sizes)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        language_array = F.lit(languages).cast("array<string>")
        label = F.array_position(language_array, F.col("lang")) - 1
        examples = examples.select(label.alias("label"), "text")

        lexicon = _build_lexicon(examples, max(1, len(languages)), lexicon_words)
        sample = _excerpts(examples, list(sizes.values()) or [1], max_examples, seed)
        words = TokenizedTexts(sample["text"].combine_chunks(), _LETTERS_AND_MARKS)
        features, word_ids = Features.of_distinct(words, lexicon)
        labels = sample["label"].to_numpy()[offsets_to_parent_indices(words.borders)]
        batches = _generate_mixed_sequences(
            labels, switch_rate, steps if len(labels) else 0, seed
        )
        crf = fit_crf(
            features, ((word_ids[indices], labels[indices]) for indices in batches)
        )
        return cls(languages, lexicon, crf)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `segments` for each document (doc_id, text).

        `lang_pred` is the language with the largest expected fraction of the text's words, with
        ties going to the first in sorted order, and `score` is that fraction. `segments` are runs
        of words with the same most probable language, as (lang, start, end) in code points.

        A text that is null or has no letters gets `und`, score 0 and no segments. Rows are scored
        independently, regardless of id. Empty input gives empty output; other columns are ignored.
        """
        text = F.when(
            _has_letter() & F.lit(bool(self.languages)), F.col("text")
        ).otherwise("")
        texts = documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
        return texts.mapInArrow(self._identify, _RESULT_SCHEMA)

    def _identify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sort by length, because a batch takes one inference step per word of its longest text.
        sorted_batches = (
            rows.take(pc.sort_indices(pc.binary_length(rows["text"])))
            for rows in batches
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        for batch in split_batches(
            sorted_batches,
            "text",
            _MAX_BATCH_LABEL_BYTES // max(4, len(self.languages)),
        ):
            words = TokenizedTexts(batch["text"], _LETTERS_AND_MARKS)
            features, word_ids = Features.of_distinct(words, self.lexicon)
            potentials = self.field.potentials(features).take(word_ids, axis=0)
            marginals, _ = self.field.marginals(potentials, words.borders)
            word_counts = np.diff(words.borders)
            fractions = (
                segment_sums(marginals, words.borders)
                / np.maximum(word_counts, 1)[:, None]
            )
            predictions = np.where(
                word_counts, fractions.argmax(axis=1), len(label_names) - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": label_names.take(predictions),
                    "score": np.minimum(fractions.max(axis=1), 1),
                    "segments": _build_segments(
                        words, marginals.argmax(axis=1), label_names
                    ),
                }
            )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _top_n_per_label(rows: DataFrame, count: int, *order: Column | str) -> pa.Table:
    """Collect the top `count` rows per label, ranking per task, per task group, then globally."""
    rows = rows.withColumn("heat", F.spark_partition_id() % _MERGE_GROUPS)
    for partition_cols in (["label", "heat"], ["label"]):
        rank = F.row_number().over(Window.partitionBy(partition_cols).orderBy(*order))
        rows = rows.withColumn("rank", rank).filter(F.col("rank") <= count)
    return rows.toArrow().sort_by([("label", "ascending"), ("rank", "ascending")])


def _build_lexicon(examples: DataFrame, n_labels: int, size: int) -> Lexicon:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = (batch.sort_by("label") for batch in batches)
        for batch in split_batches(sorted_batches, "text", 3 << 20):
            words = TokenizedTexts(batch["text"], _LETTERS_AND_MARKS)
            labels = np.repeat(batch["label"].to_numpy(), np.diff(words.borders))
            for label in labels[run_start_mask(labels)]:
                word_hashes, counts = np.unique(
                    words.hashes[labels == label], return_counts=True
                )
                label_column = np.full(len(word_hashes), label)
                yield pa.record_batch(
                    {
                        "label": label_column,
                        "word": word_hashes.view(np.int64),
                        "n": counts,
                    }
                )

    counts = examples.mapInArrow(count_words, "label bigint, word bigint, n bigint")
    counts = counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
    top_words = _top_n_per_label(counts, size, F.desc("n"), "word")
    hashes, word_ids = np.unique(
        top_words["word"].to_numpy().view(np.uint64), return_inverse=True
    )
    membership = np.zeros((len(hashes) + 1, n_labels), bool)
    membership[word_ids, top_words["label"].to_numpy()] = True
    return Lexicon(hashes, membership)


def _excerpts(examples: DataFrame, sizes: list[int], total: int, seed: int) -> pa.Table:
    """Sample excerpts from the lowest-hashing distinct texts, splitting `total` evenly by label.

    `sizes` holds the distinct text count per label, used to filter out most rows before sorting.
    """
    per_label = max(1, total // len(sizes))
    sample_hash = F.pmod(F.xxhash64("text", F.lit(seed)), 1 << 52)
    sample_rates = F.lit([(2 * per_label + 1000) / size for size in sizes])
    examples = examples.filter(sample_hash / (1 << 52) < sample_rates[F.col("label")])
    start = F.pmod(
        sample_hash, F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
    ).cast("int")
    excerpt = F.substring("text", start + 1, _EXCERPT_CHARS)
    candidates = examples.select(
        "label", sample_hash.alias("draw"), excerpt.alias("text")
    )
    return _top_n_per_label(candidates.distinct(), per_label, "draw")


def _generate_mixed_sequences(
    labels: np.ndarray, switch_rate: float, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield batches of code-switched sequences as word indices into a sample sorted by `labels`.

    Each span of consecutive words starts at a random word of a random language.
    """
    rng = np.random.default_rng(seed)
    shape = (_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)
    label_starts = np.flatnonzero(run_start_mask(labels))
    sizes = np.diff(label_starts, append=len(labels))
    positions = np.arange(_SEQUENCE_WORDS)
    for _ in range(steps):
        language_ids = rng.integers(len(label_starts), size=shape)
        source_starts = label_starts[language_ids] + rng.integers(sizes[language_ids])
        span_starts = np.maximum.accumulate(
            positions * (rng.random(shape) < switch_rate), axis=1
        )
        yield (
            np.take_along_axis(source_starts, span_starts, axis=1)
            + positions
            - span_starts
        ) % len(labels)


def _build_segments(
    words: TokenizedTexts, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    text_indices = offsets_to_parent_indices(words.borders)
    first_words = np.flatnonzero(run_start_mask(text_indices, labels))
    last_words = first_words + np.diff(first_words, append=len(labels)) - 1
    text_starts = words.origins[text_indices[first_words]]
    fields = (
        label_names.take(labels[first_words]),
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
    )
    segments = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return to_list_array(segments, np.searchsorted(first_words, words.borders))
