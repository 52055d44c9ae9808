"""Classify PII candidates and redact the accepted spans."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.llm.corpus import with_text
from larder.llm.expressions import let, replace_spans, prefix_scan
from larder.llm.pii.candidates import KINDS, find_pii_candidates
from larder.llm.pii.trees import (
    Tree,
    fit_boosted_trees,
    calibrate_threshold,
    evaluate,
    to_sql,
)


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII using boosted trees and a minimum logit per PII kind.

    Each row is processed independently on its full `text`, so ids may be null or duplicated. Null
    or empty text has no spans and is left unchanged. Empty input yields empty output. Other columns
    may have any names.
    """

    trees: list[Tree]
    thresholds: list[float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        min_probability: float = 0.7,
        max_examples: int = 50_000,
        n_trees: int = 30,
        max_depth: int = 5,
    ) -> "PiiDetector":
        """Train on rows of `text` and ground-truth `spans`, an array of (kind, start, end).

        A candidate is positive if it exactly matches a span. A deterministic sample of at most
        `max_examples` candidates is split by text: three quarters to fit the trees, and the rest to
        calibrate each kind's threshold, above which a candidate is positive with at least
        `min_probability`. For a kind with no examples, only `certain` spans are accepted.
        """
        grouped_examples = _aggregate_labelled_candidates(annotated_df, max_examples)
        if not grouped_examples:
            return cls([0.0], [float("inf")] * len(KINDS))
        held_out, kinds, features, positives, totals = map(
            np.array, zip(*grouped_examples)
        )
        trees = fit_boosted_trees(
            features[~held_out],
            positives[~held_out],
            totals[~held_out],
            n_trees,
            max_depth,
        )
        logits = evaluate(trees, features)
        thresholds = [
            calibrate_threshold(
                logits[mask], positives[mask], totals[mask], min_probability
            )
            for mask in (held_out & (kinds == kind) for kind in range(len(KINDS)))
        ]
        return cls(trees, thresholds)

    def find(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id and PII `spans`, sorted by start, then by kind in `KINDS` order.

        A span is (kind, start, end, certain), with code point offsets and an exclusive end. All
        `certain` spans are returned, even if they overlap; any other span is dropped if it is
        contained in a returned one.
        """
        return self._with_spans(documents.select("doc_id", "text")).select(
            "row.doc_id", "spans"
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span with a placeholder such as `[EMAIL]`, keeping all rows and columns."""

        def build_placeholder(span: Column) -> Column:
            return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

        text = replace_spans(F.col("row.text"), F.col("spans"), build_placeholder)
        redacted_df = self._with_spans(documents).select(
            F.col("row").withField("text", text).alias("row")
        )
        return with_text(redacted_df.select("row.*"), F.col("text"))

    def _with_spans(self, documents: DataFrame) -> DataFrame:
        """Add `spans`, nesting the input columns in a `row` struct to avoid name collisions."""
        row = F.struct(*map(quoted, documents.columns)).alias("row")
        candidates_df = documents.select(
            row, find_pii_candidates(F.col("text")).alias("candidates")
        )
        logit = f"if(one.certain, double('inf'), {to_sql(self.trees, 'one.features')})"
        fields = f"one.kind, one.start, one.end, one.certain, {logit} AS logit"
        scored = F.expr(f"transform(candidates, one -> struct({fields}))")
        thresholds = F.lit(self.thresholds)
        accepted = F.filter(
            scored, lambda span: span["logit"] >= thresholds[span["kind"]]
        )
        return candidates_df.select(
            "row", _format_spans(_drop_nested_spans(accepted)).alias("spans")
        )


def _aggregate_labelled_candidates(
    annotated_df: DataFrame, max_examples: int
) -> list[tuple]:
    """Aggregate sampled candidates into sorted (held_out, kind, features, positives, total) tuples."""

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == F.col("start")) & (span["end"] == F.col("end"))
        return same_offsets & (span["kind"] == F.lit(list(KINDS))[F.col("kind")])

    text_hash = F.xxhash64("text").alias("draw")
    is_positive = F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
        "is_right"
    )
    counts_df = (
        annotated_df.select(text_hash, "spans", "text")
        .select("draw", "spans", F.inline(find_pii_candidates(F.col("text"))))
        .filter(~F.col("certain"))
        .select("draw", "start", "kind", "features", is_positive)
        .orderBy("draw", "start", "features")
        .limit(max_examples)
        .groupBy(F.col("draw") % 4 == 0, "kind", "features")
        .agg(F.count_if("is_right"), F.count("*"))
    )
    return sorted(map(tuple, counts_df.collect()))


def _sort_spans(spans: Column, *fields: str) -> Column:
    """Sort structs by `fields`; prefix a field name with `-` for descending order."""

    def add_sort_key(span: Column) -> Column:
        key = [
            -span[name[1:]] if name.startswith("-") else span[name] for name in fields
        ]
        return F.struct(F.struct(*key).alias("key"), span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    """Drop uncertain spans contained in another span; for equal offsets, keep the highest logit."""

    def prune(sorted_spans: Column, running_max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["certain"]
            | (span["end"] > F.zeroifnull(F.get(running_max_ends, i - 1))),
        )

    return let(
        _sort_spans(spans, "start", "-end", "-logit"),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda ends: prune(sorted_spans, ends),
        ),
    )


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["kind"]].alias("kind")
        return F.struct(
            kind, *(span[name].alias(name) for name in ("start", "end", "certain"))
        )

    return F.transform(_sort_spans(spans, "start", "kind", "end"), format_span)
