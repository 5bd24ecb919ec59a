"""Column expressions for finding and replacing text spans by code point offset.

All run in O(n log n) time, regardless of the number of spans in a text.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    zeroifnull,
    zip_with,
)

_CHUNK_SIZE = 512

SubstringFn = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark cannot recompute it per element."""
    return transform(array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as an array of strings."""
    return regexp_extract_all(text, lit(pattern), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, exclusive ``end`` and ``value``. Matches must be non-empty."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(values, prefix_scan(lengths, operator.add), make_span)

    return let(matches(text, pattern), add_offsets)


def with_chunked_substring(
    text: Column, body: Callable[[SubstringFn], Column]
) -> Column:
    """Call ``body`` with a function that slices the text by start and exclusive end offset.

    Spark's ``substring`` scans from the start of a string, so the text is split into chunks first.
    """

    def with_chunks(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            indices = sequence(
                (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
            )
            chunk_text = concat_ws("", transform(indices, lambda i: get(chunks, i)))
            return substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)

        return body(slice_text)

    return let(matches(text, f"(?s).{{1,{_CHUNK_SIZE}}}"), with_chunks)


def with_covered(spans: Column) -> Column:
    """Add a ``covered`` field to each sorted span: the maximum ``end`` of all preceding spans."""

    def add_covered(max_ends: Column) -> Column:
        return transform(
            spans,
            lambda span, i: span.withField("covered", zeroifnull(get(max_ends, i - 1))),
        )

    return let(prefix_scan(spans["end"], greatest), add_covered)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``.

    ``spans`` must come from ``with_covered``. Spans fully covered by earlier ones are skipped.
    """

    def rebuild_text(slice_text: SubstringFn) -> Column:
        uncovered = F.filter(spans, lambda span: span["end"] > span["covered"])
        parts = transform(
            uncovered,
            lambda s: concat(slice_text(s["covered"], s["start"]), s["replacement"]),
        )
        tail = slice_text(zeroifnull(array_max(spans["end"])), length(text))
        return concat_ws("", parts, tail)

    return with_chunked_substring(text, rebuild_text)
