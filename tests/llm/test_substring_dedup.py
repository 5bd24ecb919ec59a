"""Test suffix arrays and substring deduplication against brute-force implementations."""

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, compress, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.anchors import split_into_segments
from matchmart.llm.substring_dedup import remove_repeated_passages
from matchmart.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    documents,
    numbered,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)


def deduplicate_by_brute_force(rows, window):
    """Yield each row's ID, byte count, removed byte count, removed span count and kept bytes."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        keep_mask = bytearray([1] * len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                keep_mask[i : i + window] = bytes(window)
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, len(text), keep_mask.count(0), n_spans, bytes(
            compress(text, keep_mask)
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 256]), max_size=60), min_size=1, max_size=5
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    texts = [[*text, 0] for text in texts]
    expected = [
        offset + start
        for text, offset in zip(texts, accumulate(map(len, texts), initial=0))
        for _, start in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert build_suffix_arrays(np.concatenate(texts)).tolist() == expected


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    text = make_random_text(1, 5000, "ab").encode()
    for ngram_size in (8, 13, 20):
        anchors, starts = {}, []
        for anchor, start, end, _ in split_into_segments(text, 20, ngram_size):
            for i in range(start, end - 19):
                starts.append(i)
                assert anchors.setdefault(text[i : i + 20], anchor) == anchor
        assert starts == list(range(len(text) - 19))


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    expected = deduplicate_by_brute_force(read_sample_rows(sample_dir), 200)
    actual = queries.repeated_passages(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (*row, sha256(kept_bytes).hexdigest()) for *row, kept_bytes in expected
    )


def test_handles_edge_case_rows_and_skewed_anchors(spark, as_if_large):
    rng = random.Random(0)
    passage = make_random_text("shared", 30, "aéü")
    texts = [
        f"{make_random_text(i, 9)}{passage[rng.randrange(60) :][: rng.randrange(90)]}{make_random_text(-i - 99, 9)}"
        for i in range(200)
    ]
    texts += [
        "x" * 39,
        "y" * 40,
        "z" * 41,
        "ab" * 9000,
        "0123456789" * 2,
        "0123456789" * 2,
    ]
    rows = numbered(texts) + make_edge_case_rows()

    actual = remove_repeated_passages(
        documents(spark, rows), window=40, text_bytes=300
    ).collect()

    assert Counter(
        (
            r.doc_id,
            r.n_bytes,
            sum(s.end - s.start for s in r.spans),
            len(r.spans),
            bytes(r.kept),
        )
        for r in actual
    ) == Counter(deduplicate_by_brute_force(rows, 40))
