"""Tests for near-duplicate clustering against a brute-force, all-pairs alignment."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.alignment import banded_edit_distance, is_similar
from matchmart.llm.near_dedup import find_near_duplicates
from matchmart.llm.order_minhash import OrderMinHash
from tests.llm.support import (
    documents,
    numbered,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support.compare import rows_of

HASHER = OrderMinHash(picks=3)
RESULT_COLUMNS = ("key.doc_id", "keeper.doc_id", "class_size")


def edit_distance(first, second):
    second = np.array([hash(symbol) for symbol in second], np.int64)
    row = offsets = np.arange(len(second) + 1)
    for n, symbol in enumerate(first, 1):
        row = np.append(n, np.minimum(row[:-1] + (second != hash(symbol)), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for n in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{seed}x{n}"] * rng.randrange(2)
    return " ".join(words)


def cluster_by_brute_force(rows):
    words = {row[0]: re.sub(r"[^\w\s]|_", "", row[1].lower()).split() for row in rows}
    word_counts = {doc_id: Counter(sequence) for doc_id, sequence in words.items()}
    clusters = {doc_id: {doc_id} for doc_id in words}

    def is_near_duplicate(a, b):
        min_length, max_length = sorted((len(words[a]), len(words[b])))
        if 5 * min_length < 4 * max_length:
            return False
        overlap = sum(
            min(word_counts[a][word], word_counts[b][word])
            for word in word_counts[a].keys() & word_counts[b].keys()
        )
        return (
            5 * overlap >= 4 * max_length
            and 5 * edit_distance(words[a], words[b]) <= max_length
        )

    for a, b in combinations(words, 2):
        if b not in clusters[a] and (words[a] == words[b] or is_near_duplicate(a, b)):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.text("abc", max_size=40), st.text("abc", max_size=40), st.integers(0, 40))
def test_banded_edit_distance_is_exact_within_band(first, second, band):
    distance = edit_distance(first, second)
    actual = banded_edit_distance(first, second, band)
    assert actual == distance if distance <= band else actual >= distance
    assert is_similar(first, second, 0.5) == (
        2 * distance <= max(len(first), len(second))
    )


def test_banded_edit_distance_handles_long_sequences():
    for seed in range(6):
        text = make_random_text(seed, 700, "ab")
        first = text.split()
        second = apply_random_edits(text, 60, seed).split()[10 * seed :]
        distance = edit_distance(first, second)
        assert banded_edit_distance(first, second, distance) == distance
        assert banded_edit_distance(second, first, distance + 300) == distance


def test_sketches_are_sensitive_to_order_and_repetition():
    def estimate_similarity(first, second):
        sketches = [HASHER.sketch(HASHER.shingles(text)) for text in (first, second)]
        return (sketches[0] == sketches[1]).mean()

    passages = [make_random_text(seed, 2000) for seed in range(20)]
    text = " ".join(passages)
    assert estimate_similarity(text, text.upper() + "!") == 1
    assert estimate_similarity(text, apply_random_edits(text, 100, 0)) > 0.7
    assert estimate_similarity(text, " ".join(reversed(passages))) < 0.1
    assert estimate_similarity(passages[0] * 2, passages[0] * 12) < 0.1


def test_query_approximates_brute_force_clustering(spark, sample_dir):
    def get_duplicate_pairs(assignments):
        return {(a[0], b[0]) for a, b in combinations(assignments, 2) if a[1] == b[1]}

    rows = read_sample_rows(sample_dir)
    actual = get_duplicate_pairs(
        rows_of(queries.near_duplicates(spark, sample_dir), "doc_id", "class_id")
    )
    expected = get_duplicate_pairs(cluster_by_brute_force(rows))
    exact_duplicates = get_duplicate_pairs(sorted(rows))
    shingles = {doc_id: HASHER.shingles(text).tolist() for doc_id, text, *_ in rows}

    assert exact_duplicates <= actual <= expected
    assert len(actual - exact_duplicates) >= 0.95 * len(expected - exact_duplicates)
    assert not any(
        is_similar(shingles[a], shingles[b], 0.8) for a, b in expected - actual
    )


def test_handles_scattered_edits_and_texts_without_spaces(spark):
    def replace_every_nth_word(seed, step):
        return " ".join(
            w if n % step else "new"
            for n, w in enumerate(make_random_text(seed, 400).split())
        )

    cjk_text = "".join(
        random.Random(0).choices([chr(0x4E00 + n) for n in range(500)], k=2000)
    )
    texts = [
        text
        for step in (20, 10, 4)
        for text in (make_random_text(step, 400), replace_every_nth_word(step, step))
    ]
    texts += [cjk_text, f"{cjk_text[:900]}語{cjk_text[901:]}"]

    actual = rows_of(
        find_near_duplicates(documents(spark, numbered(texts))), *RESULT_COLUMNS
    )

    assert [canonical_id for _, canonical_id, _ in actual] == [0, 0, 2, 2, 4, 5, 6, 6]


def test_matches_brute_force_on_chains_large_clusters_and_shared_passages(
    spark, as_if_large
):
    chain = [make_random_text("chain", 200)]
    for seed in range(15):
        chain.append(apply_random_edits(chain[-1], 6, seed))
    large_cluster = [
        apply_random_edits(make_random_text("crowd", 150), 2 + seed % 7, seed)
        for seed in range(60)
    ]
    shared_passage_texts = [
        f"{make_random_text('passage', 75)} {make_random_text(n // 2, 35)} {n}"
        for n in range(60)
    ]
    halves = [make_random_text("one", 90), make_random_text("other", 90)]
    swapped_texts = [
        apply_random_edits(" ".join(halves[:: (-1) ** n]), 1, n) for n in range(50)
    ]
    rows = numbered(chain + large_cluster + shared_passage_texts + swapped_texts)

    actual = rows_of(find_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS)

    assert actual == cluster_by_brute_force(rows)
    assert actual[15] == (15, 0, 16) and actual[-1][2] == 25


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows += numbered(
        [
            "Two words",
            "two, words!",
            "?!",
            "...",
            apply_random_edits(rows[4][1], 300, 0),
        ]
    )

    actual = rows_of(find_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS)

    assert actual == [
        (None, None, 1),
        (None, 9000, 4),
        *zip(range(5), (0, 0, 2, 3, 4), (2, 2, 1, 1, 2)),
        *((doc_id, 9000, 4) for doc_id in (9000, 9001, 9002)),
        (9003, 9003, 1),
        (9004, 4, 2),
        *((9010, 9010, size) for size in (1, 2, 2)),
    ]
