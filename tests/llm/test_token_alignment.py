"""Test token alignment against a reference that encodes whole texts and compares byte ranges."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchmart.llm import queries
from matchmart.llm.shared_cuts import find_aligned_groups, find_overlapping_tokens
from matchmart.llm.token_alignment import TokenizerPair, align, count_pairs, score_links
from matchmart.llm.token_bytes import ByteLevelTokenizer, SentencePieceTokenizer
from matchmart.llm.vocabulary import tokenizer_file
from tests.llm.support import documents, numbered, make_edge_case_rows, read_sample_rows

A_FILE, B_FILE = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TOKENIZER_PAIR = TokenizerPair(
    ByteLevelTokenizer(A_FILE), SentencePieceTokenizer(B_FILE)
)
A = Tokenizer.from_file(A_FILE)
B = SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True
A_ID_TO_TOKEN = {token_id: token for token, token_id in A.get_vocab().items()}
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
TEXT_FRAGMENTS = [
    *"ab é\n\t'.1я  ▁\u0085\x00\x1f😀語",
    "  ",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


def tokenize_with_offsets(text):
    """Return the token IDs from both tokenizers, followed by their end byte offsets."""
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text or "")
    a_bytes = [
        bytes(CHAR_TO_BYTE[char] for char in A_ID_TO_TOKEN[token_id])
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(B.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], []
    return (
        a_ids,
        b_ids,
        list(accumulate(map(len, a_bytes))),
        list(accumulate(map(len, b_bytes))),
    )


def map_offsets_to_tokens(ends):
    return [
        token_index
        for token_index, span in enumerate(pairwise([0, *ends]))
        for _ in range(*span)
    ]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def align_by_brute_force(rows):
    alignments = []
    for doc_id, text, *_ in rows:
        a_ids, b_ids, a_ends, b_ends = tokenize_with_offsets(text)
        a_indices, b_indices = map_offsets_to_tokens(a_ends), map_offsets_to_tokens(
            b_ends
        )
        groups = [
            (
                a_ids[a_indices[start] : a_indices[end - 1] + 1],
                b_ids[b_indices[start] : b_indices[end - 1] + 1],
            )
            for start, end in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
        ]
        alignments.append(
            (
                doc_id,
                a_ids,
                b_ids,
                groups,
                [(a_ids[i], b_ids[j]) for i, j in set(zip(a_indices, b_indices))],
            )
        )
    pair_counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, a_ids, b_ids, groups, links in alignments:
        n_best = sum(pair_counts[pair] == max_counts[pair[0]] for pair in links)
        scores = len(links), n_best, sum(pair_counts[pair] for pair in links)
        yield doc_id, len(a_ids), len(b_ids), len(groups), *scores, serialize_groups(
            groups
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=40), max_size=4)
)
def test_finds_all_shared_boundaries_and_overlapping_tokens(texts):
    markers = [marker for text in texts for marker in [*text, *["ab"] * bool(text)]]
    a_ends, b_ends = (
        [offset for offset, marker in enumerate(markers, 1) if side in marker]
        for side in "ab"
    )
    doc_offsets = [
        0,
        *accumulate(
            sum("a" in marker for marker in text) + bool(text) for text in texts
        ),
    ]
    ends = np.array(a_ends, int), np.array(b_ends, int)

    shared_boundaries = [
        (a_ends.index(end) + 1, b_ends.index(end) + 1)
        for end in a_ends
        if end in b_ends
    ]
    assert (
        list(zip(*find_aligned_groups(*ends, np.array(doc_offsets))))
        == shared_boundaries
    )
    assert list(zip(*find_overlapping_tokens(*ends))) == sorted(
        set(zip(map_offsets_to_tokens(a_ends), map_offsets_to_tokens(b_ends)))
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    for side, (ids, doc_offsets) in enumerate(
        TOKENIZER_PAIR.encode(pa.array(["cut off", *texts])[1:])
    ):
        actual = [ids[start:end].tolist() for start, end in pairwise(doc_offsets)]
        assert actual == [tokenize_with_offsets(text)[side] for text in texts]


def test_token_alignment_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            *metrics,
            serialized_groups
            and hashlib.sha256(serialized_groups.encode()).hexdigest(),
        )
        for *metrics, serialized_groups in align_by_brute_force(
            read_sample_rows(sample_dir)
        )
    ]
    actual = queries.token_alignment(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_edge_case_scores_match_with_and_without_broadcast(
    spark, as_if_large, broadcast_pairs
):
    texts = [
        "a▁b",
        "<s> <|endoftext|> </s>",
        "x" * 5000,
        "語" * 300,
        " ",
        "tied tie",
        "tie  ",
    ]
    rows = make_edge_case_rows() + numbered(texts)
    aligned_df = align(documents(spark, rows), TOKENIZER_PAIR, written=True)
    aligned_df = aligned_df.selectExpr("*", "'clash' AS n_best", "1 AS number")

    scored_df = score_links(
        aligned_df,
        count_pairs(aligned_df, TOKENIZER_PAIR),
        TOKENIZER_PAIR,
        broadcast_pairs,
    )

    actual = scored_df.selectExpr("* EXCEPT (groups, number)", "groups")
    actual = Counter(map(tuple, actual.collect()))
    assert actual == Counter(align_by_brute_force(rows))
    assert (0, 0, 0, 0, 0, 0, 0, "") in actual


def test_group_sizes_split_packed_ids_into_aligned_groups(spark):
    rows = numbered(["Tokenizers disagree, naïvely: 12345 語"])
    aligned_row = align(documents(spark, rows), TOKENIZER_PAIR).first()
    groups_per_tokenizer = [
        np.split(np.frombuffer(ids, "<u2"), np.cumsum(sizes)[:-1])
        for ids, sizes in (
            (aligned_row.a_ids, aligned_row.a_sizes),
            (aligned_row.b_ids, aligned_row.b_sizes),
        )
    ]
    assert (
        serialize_groups(zip(*groups_per_tokenizer))
        == next(align_by_brute_force(rows))[-1]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    aligned_df = align(documents(spark, numbered(texts)), TOKENIZER_PAIR, written=True)
    scored_df = score_links(
        aligned_df, count_pairs(aligned_df, TOKENIZER_PAIR), TOKENIZER_PAIR
    )
    assert [(row.n_links, row.groups) for row in scored_df.collect()] == [
        (0, "")
    ] * len(texts)
