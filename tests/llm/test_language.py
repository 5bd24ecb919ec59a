"""Tests for language identification, including held-out accuracy and rejection criteria."""

import math
from functools import reduce
from zlib import crc32

import numpy as np
import pytest
import regex

from matchmart.llm import language, queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

ALPHABETS = {"north": "aeikmnst", "south": "aeolmnrs", "east": "абвгдеио"}


def make_labelled_rows():
    return [
        (n, make_random_text(n, 60, alphabet), lang, None)
        for n, (lang, alphabet) in enumerate(list(ALPHABETS.items()) * 40)
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_sample_rows(sample_dir)}
    predictions = queries.languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]

    assert {row.doc_id for row in held_out} == {
        n for n in labels if crc32(b"%d" % n) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.01
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_rejects_low_confidence_and_out_of_vocabulary_texts(spark):
    model = language.train(
        documents(spark, make_labelled_rows()), sample_rows=90, steps=3000
    )
    north_text = make_random_text("x", 40, ALPHABETS["north"])
    east_text = make_random_text("y", 40_000, ALPHABETS["east"])

    assert model.classify(north_text)[::2] == ("north", False)
    assert model.classify(f"{north_text * 100} {east_text}")[::2] == ("east", False)
    assert model.classify(make_random_text(0, 200, "αβγδεζηθ"))[2]
    assert {model.classify(text) for text in (None, "", "12 ?!")} == {
        ("und", 0.0, True)
    }


def test_training_covers_every_subword_in_training_texts(spark):
    rows = [(n, make_random_text(n, 3000), "en", None) for n in range(4)]
    model = language.train(documents(spark, rows), steps=1)
    assert all(model.table[language.subwords(text), -1].all() for _, text, *_ in rows)


def test_ties_resolve_to_first_language():
    table = np.ones((2**language.BUCKET_BITS, 2), np.float32)
    model = language.LanguageModel(("a", "b"), table, np.ones((1, 2)), 0.6, 0)
    assert model.classify("word") == ("a", 0.5, True)


def test_model_is_independent_of_ids_and_row_order(spark):
    rows = make_labelled_rows()
    reversed_rows = [
        (None, text, lang, "elsewhere") for _, text, lang, _ in reversed(rows)
    ]
    first, second = (
        language.train(documents(spark, r), 30, steps=50) for r in (rows, reversed_rows)
    )
    assert (first.table == second.table).all() and (
        first.weights == second.weights
    ).all()


def test_sampling_deduplicates_texts(spark):
    rows = [(n, make_random_text(max(n, 90), 5), "en", None) for n in range(100)]
    assert (
        language._sample_per_language(documents(spark, rows), sample_rows=50).count()
        == 10
    )


def test_handles_edge_case_rows_with_and_without_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    for training_df, expected_lang in (
        (docs_df, "en"),
        (docs_df.filter("lang IS NULL"), "und"),
    ):
        predictions = language.detect_languages(
            docs_df, language.train(training_df, steps=50)
        ).collect()
        actual = sorted((row.rejected, row.lang_pred) for row in predictions)
        assert actual == [(False, expected_lang)] * 6 + [(True, "und")] * 4


def test_subwords_match_reference_ngram_hashing():
    def hash_to_bucket(ngram):
        hash_value = reduce(lambda acc, char: acc * 0x01000193 + ord(char), ngram, 0)
        return hash_value * 0x9E3779B1 % 2**32 >> (32 - language.BUCKET_BITS)

    for text in (
        "A naïve ДОМ, 12 it's \U0001f600 語",
        make_random_text(0, 200),
        "",
        "a",
    ):
        words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        assert sorted(language.subwords(text)) == sorted(map(hash_to_bucket, ngrams))


def test_gradient_descent_matches_numerical_cross_entropy_gradient():
    example = language._TrainingExample(1, np.array([3, 70]), np.float32([0.25, 0.75]))
    weights = language._descend([], 3, 0)[1].astype(float)
    embeddings = np.zeros((2, language.DIMENSIONS))

    def compute_perturbed_loss(params, index, delta):
        params[index] += delta
        logits = example.shares @ embeddings @ weights
        params[index] -= delta
        return math.log(sum(map(math.exp, logits))) - logits[example.language]

    def estimate_gradient(params):
        indices = np.ndindex(params.shape)
        loss_diffs = [
            compute_perturbed_loss(params, i, 1e-5)
            - compute_perturbed_loss(params, i, -1e-5)
            for i in indices
        ]
        return np.reshape(loss_diffs, params.shape) / 2e-5

    for learning_rate in (0.1, 0.075, 0.05, 0.025):
        embeddings, weights = embeddings - 100 * learning_rate * estimate_gradient(
            embeddings
        ), weights - learning_rate * estimate_gradient(weights)

    table, learned_weights = language._descend([example], 3, steps=4)
    assert table[example.buckets, :-1] == pytest.approx(embeddings, abs=1e-5)
    assert learned_weights == pytest.approx(weights, abs=1e-6)
    assert np.flatnonzero(table.any(axis=1)).tolist() == [3, 70]


def test_calibrated_confidence_matches_accuracy():
    # The model predicts the first language with nearly 100% confidence but is only 80% accurate.
    table = np.array([[1.0, 1.0]])
    weights = np.array([[6.0, 0.0]])
    examples = [
        language._TrainingExample(int(n % 5 == 0), np.array([0]), np.ones(1))
        for n in range(1000)
    ]

    temperature, min_coverage = language._calibrate(table, weights, examples)

    assert 1 / (1 + math.exp(-6 / temperature)) == pytest.approx(0.8, abs=0.01)
    assert min_coverage == 0.5


def test_packed_examples_are_compact_and_lossless(spark):
    text = make_random_text("long", 3000)
    sample_df = language._sample_per_language(
        documents(spark, [(1, text, "en", None)]), sample_rows=10
    )
    packed = language._build_examples(sample_df).filter("part = 0").first().counts
    buckets, counts = np.unique(language.subwords(text), return_counts=True)

    assert len(packed) < 3 * len(buckets)
    (example,) = language._PackedExamples([(0, packed)])
    assert example.buckets.tolist() == buckets.tolist()
    assert example.shares.tolist() == np.float32(counts / counts.sum()).tolist()
