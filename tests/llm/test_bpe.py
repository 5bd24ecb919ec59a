"""Tests for the backtracking BPE encoder and the decoder against the tokenizers library."""

import sys
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmart.llm import bpe, queries
from matchmart.llm.vocabulary import BoundedCache, tokenizer_file
from tests.llm.support import documents, make_edge_case_rows, read_sample_rows
from tests.support.compare import rows_of
from tests.support.rows import make_df

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")
CODEC = bpe.BytePairCodec(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *"aeinst   \n\n\t\r\x1c\x85\xa0'.-=0019éß\U0001f600",
    "'ll",
    "<|endoftext|>",
    "<|",
    "ing",
]


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=60).map(
        "".join
    )
)
def test_encode_matches_reference_and_round_trips(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert CODEC.decode(ids) == text


def test_encode_matches_reference_on_long_runs_and_unicode_range():
    code_points = (
        cp for cp in range(0, sys.maxunicode, 7) if not 0xD800 <= cp < 0xE000
    )
    for text in (
        "a" * 100_001,
        "=" * 999,
        " " * 999 + "x",
        "ab" * 999,
        "".join(map(chr, code_points)),
    ):
        assert CODEC.encode(text).tolist() == LIBRARY.encode(text).ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(ids):
    assert CODEC.decode(np.array(ids, int)) == LIBRARY.decode(
        ids, skip_special_tokens=False
    )


def test_round_trip_query_matches_reference(spark, sample_dir):
    def build_expected_row(doc_id, text, *_):
        ids = LIBRARY.encode(text).ids
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    actual = rows_of(queries.token_round_trip(spark, sample_dir))
    assert actual == sorted(
        build_expected_row(*row) for row in read_sample_rows(sample_dir)
    )


def test_handles_edge_case_rows(spark):
    encoded_df = bpe.encode(documents(spark, make_edge_case_rows()), CODEC)
    malformed_df = make_df(
        spark, [(1, None), (2, [64, None, -1, 65])], "doc_id BIGINT, ids ARRAY<INT>"
    )
    expected = [
        (1, ""),
        (2, "ab"),
        *((doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()),
    ]

    actual = rows_of(bpe.decode(encoded_df.union(malformed_df), CODEC))

    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(tokenizer_file("word_bpe_49k.json"))


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(str.upper, capacity=8)
    assert [cache[f"a{n}"] for n in range(100)] == [f"A{n}" for n in range(100)]
    assert len(cache) <= 8 and "a0" in cache
