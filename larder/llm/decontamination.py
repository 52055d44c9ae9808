"""Detect and remove benchmark contamination in training documents, using only Spark SQL.

A *word* is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
An *n-gram* (the `window` column) is `n` consecutive words of a benchmark item, or all words of a
shorter item. A document word is *matched* if it lies inside an occurrence of any such n-gram.

The benchmark n-gram hashes are broadcast, and document n-grams are filtered against them map-side.
Only hash matches are compared word by word and shuffled. If the benchmark is too large to
broadcast, first its n-grams and then its hashes fall back to a shuffle join, which gives the same
result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import MAX_BROADCAST_ROWS, filter_by_keys, row_key, with_text
from larder.llm.expressions import (
    let,
    replace_spans,
    prefix_scan,
    find_consecutive_runs,
)
from larder.llm.interim import materialise

_WORD = r"[\p{Alnum}\P{ASCII}]+"
_BYTES_PER_HASH = 32
_BYTES_PER_ROW = 64


class BenchmarkIndex:
    """An n-gram index of benchmark `items` (item_id, text) for detecting contaminated documents.

    Items with null text or no words have no n-grams. Duplicate items count once. An item with a
    null ID is matched like any other, but is not listed or counted.

    Documents require `doc_id` and `text`. Each row is evaluated on its own full text, even if its
    ID is null or duplicated; null text has no words. With an empty benchmark, all documents are
    clean. Other columns are never read, regardless of their names.
    """

    def __init__(
        self, items: DataFrame, n: int = 10, max_broadcast_bytes: int = 256 << 20
    ):
        words_df = items.select("item_id", F.explode(F.array(_words())).alias("words"))
        words_df = words_df.withColumn(
            "width", F.least(F.size("words"), F.lit(n))
        ).filter("width > 0")
        ngrams = _windows(words_df, "item_id").groupBy("window")
        ngrams = materialise(ngrams.agg(F.collect_set("item_id").alias("item_ids")))
        size_bytes = (
            F.octet_length(F.array_join("window", ""))
            + 16 * F.size("window")
            + 8 * F.octet_length(F.col("item_ids").cast("string"))
            + _BYTES_PER_ROW
        )
        stats = (
            ngrams.groupBy(F.size("window"))
            .agg(F.count("*"), F.sum(size_bytes))
            .collect()
        )
        hashes = ngrams.select(F.xxhash64("window").alias("hash"))
        hashes_fit = (
            _BYTES_PER_HASH * sum(count for _, count, _ in stats) <= max_broadcast_bytes
        )
        ngrams_fit = (
            sum(size_bytes for _, _, size_bytes in stats) <= max_broadcast_bytes
        )
        self._hashes = F.broadcast(hashes) if hashes_fit else hashes
        self._windows = F.broadcast(ngrams) if ngrams_fit else ngrams
        self._widths = sorted(width for width, _, _ in stats) or [n]

    def report(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, `n_words`, `n_hit`, sorted matching `item_ids` and `word_spans` per row.

        The spans are the maximal runs of matched words, as (start, end) with an exclusive end.
        """
        n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast(
            "bigint"
        )
        word_counts = documents.select(
            row_key(documents).alias("key"), n_words.alias("n_words")
        )
        matches = self._findings(documents)
        return word_counts.join(matches, "key", "left").select(
            F.col("key.id").alias("doc_id"),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("word_spans", F.array()).alias("word_spans"),
        )

    def remove_documents(self, documents: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        return filter_by_keys(
            documents,
            materialise(self._hits(documents).select("key").distinct()),
            "anti",
        )

    def remove_spans(self, documents: DataFrame, filler: str = "") -> DataFrame:
        """Replace each run of matched words and its inner separators with `filler`.

        No rows are dropped.
        """
        matches = materialise(self._findings(documents).select("key", "word_spans"))
        if (
            matches.agg(F.sum(F.size("word_spans"))).first()[0] or 0
        ) <= MAX_BROADCAST_ROWS:
            matches = F.broadcast(matches)
        joined = documents.join(matches, row_key(documents) == matches["key"], "left")
        spans = F.when(
            matches["key"].isNotNull(), _to_code_point_spans(matches["word_spans"])
        )
        cleaned = with_text(
            joined, replace_spans(F.col("text"), spans, lambda _: F.lit(filler))
        )
        return cleaned.drop(matches["key"], matches["word_spans"])

    def _hits(self, documents: DataFrame) -> DataFrame:
        """Return one row per n-gram match: key, `first` word index, `width` and `item_ids`."""
        words_df = documents.select(
            row_key(documents).alias("key"), _words().alias("words")
        )
        words_df = words_df.withColumn("width", F.explode(F.lit(self._widths)))
        return (
            _windows(words_df, "key", "first", "width")
            .join(self._hashes, F.xxhash64("window") == F.col("hash"), "semi")
            .join(self._windows, "window")
            .drop("window")
        )

    def _findings(self, documents: DataFrame) -> DataFrame:
        """Aggregate matches per contaminated document into key, n_hit, item_ids and word_spans."""
        matches = (
            self._hits(documents)
            .groupBy("key")
            .agg(
                F.collect_set(F.struct("first", "width")).alias("places"),
                F.collect_set("item_ids").alias("item_ids"),
            )
        )
        word_indices = F.transform(
            "places",
            lambda hit: F.sequence(hit["first"], hit["first"] + hit["width"] - 1),
        )
        return matches.withColumn("hit", _sorted_union(word_indices)).select(
            "key",
            F.size("hit").alias("n_hit"),
            _sorted_union(F.col("item_ids")).alias("item_ids"),
            find_consecutive_runs(F.col("hit")).alias("word_spans"),
        )


def _words() -> Column:
    """Split `text` into words, lowercasing A-Z.

    The result is non-nullable; otherwise Spark would split each text again just to filter nulls.
    """
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0), F.array())


def _windows(words_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `words` into one row per n-gram (`window`) of `width` words, starting at `first`."""
    max_start = F.size("words") - F.col("width")
    exploded = words_df.withColumn(
        "first", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
    )
    return exploded.select(
        *keep_cols, F.slice("words", F.col("first") + 1, "width").alias("window")
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _to_code_point_spans(word_spans: Column) -> Column:
    """Convert spans of word indices to spans of code point offsets in `text`."""

    def convert_spans(lengths: Column, ends: Column) -> Column:
        return F.transform(
            word_spans,
            lambda span: F.struct(
                (ends[span["start"]] - lengths[span["start"]]).alias("start"),
                ends[span["end"] - 1].alias("end"),
            ),
        )

    def compute_offsets(lengths: Column) -> Column:
        deltas = F.zip_with(
            F.split("text", _WORD), lengths, lambda sep, length: F.length(sep) + length
        )
        ends = let(
            deltas, lambda values: prefix_scan(values, lambda left, right: left + right)
        )
        return let(ends, lambda end_offsets: convert_spans(lengths, end_offsets))

    return let(
        F.transform(F.regexp_extract_all("text", F.lit(_WORD), 0), F.length),
        compute_offsets,
    )
