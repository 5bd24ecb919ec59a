"""Tests that sequence packing puts every token in exactly one chunk, with little padding."""

import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmart.llm import packing, queries
from matchmart.llm.differencing import balance, pack_windows
from matchmart.llm.vocabulary import tokenizer_file
from tests.llm.support import documents, numbered, make_edge_case_rows, read_sample_rows
from tests.support.compare import rows_of

TOKENIZER_PATH = tokenizer_file("word_bpe_49k.json")
ENCODER = packing.Encoder(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *"aAsΣİé  \n\t\x0b\x1c\xa0\N{COMBINING ACUTE ACCENT}'.,!12",
    "'ll",
    "<|endoftext|>",
]


def encode_reference_ids(text):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1]


def test_differencing_matches_textbook_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert [load for load, _ in balance(sizes, range(5), 2)] == [14, 16]
    assert [load for load, _ in balance(sizes, range(5), 3)] == [8, 11, 11]
    assert len(pack_windows([6, 6, 6], 10)) == 3
    with pytest.raises(ValueError, match="capacity"):
        pack_windows([11], 10)


def test_differencing_matches_naive_tuple_merging():
    rng = random.Random(0)
    for _ in range(200):
        sizes, num_bins = rng.sample(
            range(1, 10**9), rng.randint(1, 30)
        ), rng.randint(2, 6)
        tuples = [[0] * (num_bins - 1) + [size] for size in sizes]
        while len(tuples) > 1:
            *tuples, second, first = sorted(
                tuples, key=lambda loads: loads[-1] - loads[0]
            )
            tuples.append(sorted(a + b for a, b in zip(first, reversed(second))))
        actual = [load for load, _ in balance(sizes, range(len(sizes)), num_bins)]
        assert actual == [load for load in tuples[0] if load]


def find_min_window_count(sizes, capacity, loads=()):
    """Return the minimum window count by trying every assignment of items to windows."""
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    candidates = [
        (*loads[:n], load + size, *loads[n + 1 :]) for n, load in enumerate((*loads, 0))
    ]
    return min(
        find_min_window_count(remaining, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_window_count_is_near_optimal():
    rng = random.Random(0)
    cases = [[rng.randint(1, 50) for _ in range(8)] for _ in range(100)]
    extra_windows = [
        len(pack_windows(sizes, 50)) - find_min_window_count(sizes, 50)
        for sizes in cases
    ]
    assert set(extra_windows) <= {0, 1} and sum(extra_windows) <= 10


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_packs_every_item_once_within_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    )
)
def test_per_word_encoding_matches_reference_tokenizer(text):
    assert (
        np.frombuffer(ENCODER.encode(text.encode()), "<u4").tolist()
        == encode_reference_ids(text)[:-1]
    )


def test_whitespace_preserving_tokenizer_encodes_whole_text():
    path = tokenizer_file("byte_bpe_50k.json")
    text = "two  words\n"
    ids = np.frombuffer(packing.Encoder(path).encode(text.encode()), "<u4")
    assert ids.tolist() == Tokenizer.from_file(path).encode(text).ids


def test_query_packs_every_token_with_little_padding(spark, sample_dir):
    chunks = queries.packed_pieces(spark, sample_dir).orderBy("offset").collect()
    expected = [
        (doc_id, start, len(chunk), crc32(chunk), len(ids))
        for doc_id, text, *_ in read_sample_rows(sample_dir)
        for ids in [np.array(encode_reference_ids(text), "<u4")]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and np.mean(list(sequence_lengths.values())) > 0.985 * 2048
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, as_if_large):
    rows = make_edge_case_rows(long_words=3000) + numbered(["again"]) * 300
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows), ENCODER, 64, end_id=1
    )
    packed_df, repartitioned_packed_df = (
        packing.pack(df, 64, pool_size=50)
        for df in (chunks_df, chunks_df.repartition(7))
    )

    actual = []
    for _, lengths, ids in packing.build_sequences(
        packed_df, 64, padding_id=7
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(ids, "<u4"), list(accumulate(lengths))
        )
        assert padding.tolist() == [7] * (64 - sum(lengths))
        actual += [chunk.tolist() for chunk in chunks]

    encoded = [encode_reference_ids(text) for _, text, *_ in rows]
    assert sorted(actual) == sorted(
        tokens[n : n + 64] for tokens in encoded for n in range(0, len(tokens), 64)
    )
    assert rows_of(packed_df) == rows_of(repartitioned_packed_df)
