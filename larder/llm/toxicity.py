"""Document-level toxicity scoring with a factorization machine over hashed terms.

The model learns a weight and a latent vector per term, and adds the dot product of two terms'
vectors when they co-occur. This captures interactions that a linear model cannot, such as an insult
that is toxic alongside the mention of a group although neither is toxic alone.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import broadcast_if_small
from larder.llm.interim import release_session_memory, limit_arrow_batch_size, temporary
from larder.llm.kernels.batches import (
    to_list_array,
    sizes_to_offsets,
    flat_items,
    run_start_mask,
    split_batches,
)
from larder.llm.kernels.factorization import (
    FactorizationMachine,
    fit_factorization_machine,
    extract_term_sets,
)

_MAX_BATCH_TEXT_BYTES = 512 << 10

# Each task in a top-N query returns its own top N rows, so the task count must be bounded too.
_MAX_RANKING_TASKS = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes and a factorization machine with one row per term.

    Terms never share a parameter row, because a long non-toxic text would then collide with toxic
    terms by chance.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        rank: int = 8,
        penalty: float = 4.0,
        epochs: int = 2,
        min_steps: int = 100,
        dropout: float = 0.2,
        seed: int = 1,
    ) -> "ToxicityModel":
        """Train on the documents (doc_id, text) that have a row in `labels` (doc_id, toxic).

        The model is fitted on every term in a deterministic sample of at most `max_examples`
        labelled documents. Each term's `penalty` decreases with the square of its odds ratio across
        all labelled documents. Examples are deduplicated by text and label. Training runs for
        `epochs` full epochs, or more if a small sample needs them to reach `min_steps` steps.

        Rows with a null label or id are dropped. An id with conflicting labels is treated as toxic.
        Null text has no terms. With no training examples, every text scores 0.5.
        """
        spark = documents.sparkSession
        label = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
        labels = labels.groupBy("doc_id").agg(label).dropna()
        examples = documents.select("doc_id", "text").join(
            broadcast_if_small(labels), "doc_id"
        )
        with (
            temporary(examples.select("label", "text").distinct()) as examples,
            limit_arrow_batch_size(spark),
        ):
            examples = _with_sample_flag(examples, max_examples, seed)
            vocabulary, effect_sizes = _compute_term_effect_sizes(examples)
            penalties = penalty * np.exp(-2 * effect_sizes)
            del effect_sizes
            release_session_memory(spark)
            sample = _collect_training_sample(examples, vocabulary)
            release_session_memory(spark)
        fm = fit_factorization_machine(
            *sample, penalties, rank, epochs, min_steps, dropout, seed
        )
        del sample, penalties
        release_session_memory(spark)
        return cls(vocabulary, fm)

    def score(self, text: Column | str) -> Column:
        """Return the probability that `text` is toxic. Null and empty texts have no terms."""
        # Broadcast the model: in a closure, each worker would hold it twice, pickled and unpickled.
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.terms, tuple(self.machine))
        )

        def scores(texts: pa.Array) -> pa.Array:
            vocabulary = broadcast_model.value[0]
            fm = FactorizationMachine(*broadcast_model.value[1])
            batches = split_batches(
                [pa.record_batch({"text": texts})], "text", _MAX_BATCH_TEXT_BYTES
            )
            probabilities = [
                fm.predict(*extract_term_sets(batch["text"], vocabulary))[0]
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *probabilities]))

        return F.arrow_udf(scores, "double")(text)

    def remove_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Score each row independently and return those below `threshold`, unchanged."""
        return documents.filter(self.score("text") < threshold)


def _with_sample_flag(examples: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Add each example's hash as `draw` and flag the lowest `sample_size` hashes as `sampled`."""
    hashed = examples.withColumn("draw", F.xxhash64("label", "text", F.lit(seed)))
    lowest_hashes = (
        hashed.select("draw")
        .coalesce(_MAX_RANKING_TASKS)
        .orderBy("draw")
        .limit(sample_size)
    )
    return hashed.withColumn(
        "sampled", F.col("draw") <= lowest_hashes.agg(F.max("draw")).first()[0]
    )


def _compute_term_effect_sizes(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted term hashes of the sampled examples and their effect sizes.

    The effect size is the absolute log odds ratio across all examples minus one standard error,
    clipped at zero.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_non_toxic = class_counts.get(0, 0)
    counts = (
        examples.select("text", "label", F.col("sampled").cast("int"))
        .mapInArrow(
            _count_terms, "term bigint, texts bigint, toxic bigint, sampled bigint"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "sampled")))
        .filter("sampled > 0")
        .drop("sampled")
        .toArrow()
        .sort_by("term")
    )
    toxic = counts["toxic"].to_numpy()
    non_toxic = np.subtract(counts["texts"], counts["toxic"])
    contingency = (
        np.array([toxic, non_toxic, n_toxic - toxic, n_non_toxic - non_toxic]) + 0.5
    )
    effect_sizes = np.abs([1, -1, -1, 1] @ np.log(contingency)) - np.sqrt(
        (1 / contingency).sum(axis=0)
    )
    return counts["term"].to_numpy(), np.maximum(effect_sizes, 0)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        terms, offsets = extract_term_sets(batch["text"])
        flags = batch["sampled"].to_numpy() << 1 | batch["label"].to_numpy()
        packed = np.sort(terms << 2 | np.repeat(flags, np.diff(offsets)))
        run_starts = np.flatnonzero(run_start_mask(packed >> 2))
        yield pa.record_batch(
            {
                "term": packed[run_starts] >> 2,
                "texts": np.diff(run_starts, append=len(packed)),
                "toxic": np.add.reduceat(packed & 1, run_starts),
                "sampled": np.add.reduceat(packed >> 1 & 1, run_starts),
            }
        )


def _collect_training_sample(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sampled examples as term indices into `vocabulary`, row offsets and labels."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            terms, offsets = extract_term_sets(batch["text"], vocabulary)
            term_lists = to_list_array(terms.astype(np.int32), offsets)
            yield batch.drop_columns("text").append_column("terms", term_lists)

    sampled_examples = examples.filter("sampled").select("draw", "label", "text")
    encoded = sampled_examples.mapInArrow(
        encode, "draw bigint, label int, terms array<int>"
    )
    sample = encoded.toArrow()
    # Sorting the table would copy all terms several times. Reordering row views copies them once.
    chunks = map(flat_items, sample["terms"].chunks)
    rows = [
        terms[start:end]
        for terms, offsets in chunks
        for start, end in pairwise(offsets)
    ]
    order = np.argsort(sample["draw"].to_numpy(), kind="stable")
    terms = np.concatenate([np.empty(0, np.int32), *(rows[i] for i in order)])
    sizes = np.array([len(rows[i]) for i in order], np.int64)
    return terms, sizes_to_offsets(sizes), sample["label"].to_numpy()[order]
