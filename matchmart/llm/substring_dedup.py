"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

A suffix array of the whole corpus would not fit in one task, so windows are first partitioned by
anchor. Equal windows share an anchor, so anchors that occur once can be skipped and the rest can be
searched independently. Identical segments are counted instead of being sorted again. An anchor's
distinct segments are concatenated into one text, in whose suffix array equal windows are adjacent.

A skewed anchor with too much text, such as one in a line shared by many documents, is split into
blocks that are sorted separately. Each block passes one copy of each distinct window to the next
round, which repartitions by a longer anchor. The longest anchor is the window itself, which
eliminates the skew. Hashes are only used for partitioning: removed text is compared byte for byte.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from matchmart.llm.anchors import split_into_segments
from matchmart.llm.arrays import concat_ranges, find_runs
from matchmart.llm.corpus import document_key, document_text
from matchmart.llm.suffix_array import build_suffix_arrays
from matchmart.llm.tasks import Columns, map_batches, map_rows, store
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name

_SORT_BATCH_SIZE = 2**19
_COMPARE_BATCH_SIZE = 2**14


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, text_bytes: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it falls within a sequence of ``window`` bytes (at least 8) that also
    occurs elsewhere, in the same row or another. All occurrences are removed, including the first.
    Spans are maximal runs of removed UTF-8 bytes, with ``start`` and exclusive ``end``, and may
    split a character. Null text is treated as empty, duplicate rows count as separate occurrences,
    and a null id is treated like any other id. ``text_bytes`` is the approximate maximum length of
    a suffix array and does not affect the result.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes.")

    def remove_spans(
        doc_id: int | None, text: bytes, matches: list[dict] | None
    ) -> Iterator[tuple]:
        spans = _merge_spans([(span["start"], span["end"]) for span in matches or ()])
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        kept = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, len(text), spans, kept

    texts = docs.select(document_key(), document_text().cast("binary"))
    ngram_sizes = sorted({max(window // 5, 8), max(2 * window // 3, 8), window})
    spans = _find_repeated_spans(
        texts.withColumn("offset", lit(0)), window, ngram_sizes, text_bytes
    )
    spans = store(
        spans.groupBy("key").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    annotated = skew_join(texts, spans, ["key"], "left").select(
        "key.doc_id", "text", "spans"
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    return map_rows(annotated, remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, window: int, ngram_sizes: Sequence[int], max_bytes: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans that together cover all repeated windows.

    Each ``text`` is the slice of its ``key``'s bytes that starts at ``offset``.
    """
    ngram_size, *next_sizes = ngram_sizes
    occurrences = store(_find_candidate_segments(texts, window, ngram_size))
    segments = occurrences.groupBy("anchor", "text").agg(
        (count("*") > 1).alias("copied")
    )
    segments = store(
        segments.withColumns({"key": _segment_key(), "size": length("text")})
    )

    unresolved = (
        segments.groupBy("anchor")
        .agg(expr("NOT every(copied) AS open"), F.sum("size").alias("total"))
        .filter("open")
        .select(
            "anchor",
            (ceil(col("total") / max_bytes) if next_sizes else lit(1)).alias("blocks"),
        )
    )
    results = store(
        _find_spans_with_suffix_arrays(
            skew_join(segments, unresolved, ["anchor"]), window
        )
    )
    span_dfs = [
        segments.filter("copied").selectExpr("key", "0 AS start", "size AS end"),
        results.filter("text IS NULL").drop("text"),
    ]
    pending = results.filter("text IS NOT NULL").selectExpr(
        "key", "text", "start AS offset"
    )
    if not pending.isEmpty():
        span_dfs.append(_find_repeated_spans(pending, window, next_sizes, max_bytes))

    segment_offsets = occurrences.select(
        "key", "offset", _segment_key().alias("segment")
    )
    segment_spans = union_by_name(span_dfs).withColumnRenamed("key", "segment")
    return skew_join(segment_offsets, segment_spans, ["segment"]).selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _segment_key() -> Column:
    return substring(unhex(sha2("text", 256)), 1, 16)


def _find_candidate_segments(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Other segments are never shuffled."""

    def list_anchors(owner: int, text: bytes) -> Iterator[tuple]:
        anchors, _, _, is_repeated = split_into_segments(text, window, ngram_size).T
        yield owner, np.repeat(anchors, 1 + is_repeated)

    def extract_segments(
        key: object, offset: int, text: bytes, anchors: list[int]
    ) -> Iterator[tuple]:
        anchors = set(anchors)
        for anchor, start, end, _ in split_into_segments(
            text, window, ngram_size
        ).tolist():
            if anchor in anchors:
                yield key, offset + start, anchor, text[start:end]

    texts = texts.withColumn("owner", xxhash64("key"))
    postings = map_rows(
        texts.select("owner", "text"), list_anchors, "owner LONG, anchors ARRAY<LONG>"
    )
    postings = store(postings).selectExpr("owner", "explode(anchors) AS anchor")
    repeated_anchors = store(
        postings.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    doc_anchors = skew_join(postings, repeated_anchors, ["anchor"], "left_semi")
    doc_anchors = store(
        doc_anchors.groupBy("owner").agg(collect_set("anchor").alias("anchors"))
    )

    candidates = skew_join(texts, doc_anchors, ["owner"]).select(
        "key", "offset", "text", "anchors"
    )
    schema = f"key {dict(texts.dtypes)['key']}, offset INT, anchor BIGINT, text BINARY"
    return map_rows(candidates, extract_segments, schema)


def _find_spans_with_suffix_arrays(segments: DataFrame, window: int) -> DataFrame:
    """Return repeated spans (null ``text``) and spans that need another round (with ``text``)."""

    def search_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        lengths = [len(text) for text in texts]
        sizes = batch["sizes"].flatten().to_numpy().astype(np.intp)
        offsets = np.cumsum(sizes) - sizes
        window_starts = concat_ranges(offsets, sizes - window + 1)
        is_repeated, is_first = _find_duplicate_windows(
            data, lengths, window_starts, window
        )
        is_first &= np.repeat(np.asarray(batch["crowded"]), lengths)

        repeated = _windows_to_spans(is_repeated, window)
        pending = _windows_to_spans(is_first, window)
        starts, ends = np.concatenate([repeated, pending]).T
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        span_texts = [None] * len(repeated) + [
            data[start:end] for start, end in pending
        ]
        keys = batch["keys"].flatten().take(segment_idx)
        return (
            keys,
            starts - offsets[segment_idx],
            ends - offsets[segment_idx],
            span_texts,
        )

    blocks = segments.groupBy("anchor", "blocks", pmod(xxhash64("key"), "blocks"))
    texts = blocks.agg(
        expr("sort_array(collect_list((key, size, text))) AS parts")
    ).selectExpr(
        "parts.key AS keys",
        "parts.size AS sizes",
        "aggregate(parts.text, X'', (head, part) -> head || part) AS text",
        "blocks > 1 AS crowded",
    )
    # Texts in a batch are suffix-sorted in lockstep, so they should have similar lengths.
    texts = texts.sortWithinPartitions(length("text"))
    schema = "key BINARY, start INT, end INT, text BINARY"
    return map_batches(texts, search_batch, schema, _SORT_BATCH_SIZE)


def _find_duplicate_windows(
    data: bytes, lengths: Sequence[int], starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the windows at ``starts`` that repeat in their text, and one of each distinct window."""
    content = np.frombuffer(data, np.uint8)
    ends = np.cumsum(lengths)
    positions = np.full(len(data), -1)
    positions[starts] = starts
    order = build_suffix_arrays(np.insert(content.astype(np.uint16) + 1, ends, 0))
    order = np.insert(positions, ends, -1)[order]
    order = order[order >= 0]

    equals_prev = np.zeros(len(order) + 1, bool)
    windows = sliding_window_view(content, window)
    for low in range(0, len(order), _COMPARE_BATCH_SIZE):
        rows = windows[order[low : low + _COMPARE_BATCH_SIZE + 1]]
        equals_prev[low + 1 : low + len(rows)] = (rows[1:] == rows[:-1]).all(axis=1)
    is_repeated, is_first = np.zeros((2, len(data)), bool)
    is_repeated[order], is_first[order] = (
        equals_prev[:-1] | equals_prev[1:],
        ~equals_prev[:-1],
    )
    return is_repeated, is_first


def _windows_to_spans(mask: np.ndarray, window: int) -> np.ndarray:
    """Return a (start, end) row for each run of consecutive windows flagged in ``mask``."""
    starts, lengths = find_runs(mask)
    return np.column_stack([starts, starts + lengths + window - 1])[mask[starts]]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
