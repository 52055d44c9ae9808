"""Array and string column expressions that run in near-linear time in the size of each value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of non-negative values, doubling the stride each step."""
    steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    return F.aggregate(steps, values, scan_step)


def find_consecutive_runs(positions: Column) -> Column:
    """Collapse sorted, distinct integers into maximal half-open ranges [start, end)."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of `text` with `replacement(span)`.

    Spans are structs with `start` and `end` code point offsets, sorted by start. Overlapping spans
    are merged and use the first span's replacement.
    """

    def rewrite(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            preceding_text = _substring_from_blocks(blocks, prev_end, span["start"])
            return F.when(
                span["start"] >= prev_end, F.concat(preceding_text, replacement(span))
            )

        tail = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.size(blocks) * _BLOCK_CHARS
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    def apply_replacements(spans: Column) -> Column:
        bindings = F.struct(
            prefix_scan(spans["end"], F.greatest).alias("reached"),
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0).alias(
                "blocks"
            ),
        )
        rewritten = let(
            bindings, lambda bound: rewrite(spans, bound["reached"], bound["blocks"])
        )
        return F.when(F.size(spans) > 0, rewritten).otherwise(text)

    return let(spans, apply_replacements)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size text blocks, avoiding a scan from the text's start."""
    first_block, last_block = (
        (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)
