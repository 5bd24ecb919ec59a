"""Tests for spelling variant grouping against a brute-force, all-pairs comparison."""

import os
import random
import re
from collections import Counter

import pytest

from matchmart.llm.spelling import group_variants, explode_words
from tests.llm.support import documents, numbered, make_edge_case_rows
from tests.support.compare import rows_of
from tests.support.rows import make_df


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if first == second or len(longer) - len(shorter) > 1:
        return False
    prefix_length = len(os.path.commonprefix([shorter, longer]))
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def group_by_brute_force(words, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbour.items()
        if counts.get(neighbour, 0) >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def run_group_variants(spark, words, **thresholds):
    words_df = make_df(
        spark, [(word, 1, 1) for word in words], "word STRING, n INT, rank INT"
    )
    return rows_of(group_variants(words_df.repartition(3), **thresholds))


def test_handles_dense_vocabulary_with_repeated_characters_and_ties(spark, as_if_large):
    rng = random.Random(5)
    vocabulary = {
        "".join(rng.choices("aab$é￿😀", k=rng.randint(0, 6))) for _ in range(900)
    }
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 1, 2, 4, 9, 20]))
    ]

    actual = run_group_variants(spark, [*words, None], min_length=0, min_count=1)

    assert actual == group_by_brute_force(words, 0, 1)


def test_long_variant_chain_resolves_to_single_root(spark):
    words = [
        word for n in range(12) for word in ["b" * n + "a" * (11 - n)] * (3 * 2**n)
    ]
    actual = run_group_variants(spark, words)
    assert actual == group_by_brute_force(words) and {row[2] for row in actual} == {
        "b" * 11
    }


def test_finds_variants_of_long_words(spark):
    words = []
    for length in (31, 32, 33, 34, 65, 66, 20_000):
        word = "".join(random.Random(length).choices("abé", k=length))
        words += [word] * 6
        for index in (0, length // 2, length - 1):
            words += [
                word[:index] + replacement + word[index + 1 :]
                for replacement in ("", "x", "xy")
            ] * 3
    assert run_group_variants(spark, words) == group_by_brute_force(words)


def test_handles_edge_case_rows(spark):
    texts = [
        "Éclair ÉCLAIR éclair, house2horse hoūse " * 3,
        "HOUSE house×s Éclairs " * 4,
    ]
    rows = make_edge_case_rows() + numbered(texts)
    tokens = [
        token
        for _, text, *_ in rows
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]

    actual = rows_of(group_variants(explode_words(documents(spark, rows))))

    assert actual == group_by_brute_force(
        token.encode().lower().decode() for token in tokens
    )
    assert ("horse", "house", "house", 3, 1, 7) in actual
    assert ("éclair", "Éclair", "Éclair", 3, 1, 6) in actual


def test_empty_input_returns_no_words(spark):
    assert group_variants(explode_words(documents(spark, []))).collect() == []


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        run_group_variants(spark, [], ratio=1)
