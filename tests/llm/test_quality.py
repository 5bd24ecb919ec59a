"""Tests for text statistics against reference SQL and robust estimates on a known distribution."""

from itertools import combinations

import numpy as np
import pytest

from matchmart.llm import definitions, queries
from matchmart.llm.covariance import RobustCovarianceEstimator, chi_square_quantile
from matchmart.llm.quality import evaluate_quality
from tests.llm.support import (
    assert_matches_sql,
    documents,
    numbered,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support.compare import rows_of
from tests.support.rows import make_df, read_rows


def test_query_matches_reference_sql_and_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df, read_sample_rows(sample_dir), definitions.BASE_QUALITY
    )

    predictions = dict(rows_of(result_df.filter("NOT base_failed"), "doc_id", "kept"))
    labels = [
        row for row in read_rows(sample_dir, "labels") if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.98
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-3)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.3458, abs=1e-3)


def test_estimate_is_robust_to_outliers_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    outliers = np.vstack([rng.normal([3, -3], 0.2, (400, 2)), [[9, 9]] * 5000])
    rows = [
        (group, (point + group).tolist())
        for group in (0, 50)
        for point in [*inliers, *outliers]
    ]
    points_df = make_df(spark, rows, "group BIGINT, point ARRAY<DOUBLE>")

    estimates = (
        RobustCovarianceEstimator([0.001, 0.001], block_rows=100)
        .estimate(points_df)
        .collect()
    )

    assert len(estimates) == 2
    for group, _, whitening in estimates:
        shift, scale = np.split(np.reshape(whitening, (2, 3)), [1], axis=1)
        assert -np.linalg.solve(scale, shift).ravel() == pytest.approx(
            [group] * 2, abs=0.2
        )
        assert np.linalg.inv(scale.T @ scale) == pytest.approx(covariance, rel=0.3)


@pytest.mark.parametrize("seed", range(3))
def test_estimate_is_centred_on_minimum_covariance_determinant_subset(spark, seed):
    rng = np.random.default_rng(seed)
    points = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal([7, -5], 4, (3, 2))])
    best_subset = min(
        map(np.array, combinations(points, 9)), key=lambda p: np.linalg.det(np.cov(p.T))
    )

    points_df = make_df(
        spark, [(0, p) for p in points.tolist()], "group BIGINT, point ARRAY<DOUBLE>"
    )
    whitening = np.reshape(
        RobustCovarianceEstimator([1e-6, 1e-6]).estimate(points_df).first().whitening,
        (2, 3),
    )

    assert -np.linalg.solve(whitening[:, 1:], whitening[:, 0]) == pytest.approx(
        best_subset.mean(axis=0)
    )


def test_outlier_baseline_depends_on_language_and_source(spark):
    def make_text_with_asterisks(seed):
        return make_random_text(seed, 100).replace(" ", " * ")

    rows = [(n, make_random_text(n, 100), "en", "news") for n in range(40)]
    rows += [(n, make_text_with_asterisks(n), "en", None) for n in range(40, 80)]
    rows += [(n, make_random_text(n, 100), None, f"blog {n}") for n in range(80, 120)]
    rows += [
        (200, make_text_with_asterisks(0), "en", "news"),
        (201, make_random_text(1, 100), "en", None),
    ]
    rows += [
        (202, make_text_with_asterisks(2), None, "blog"),
        (203, make_text_with_asterisks(3), "rare", "news"),
    ]

    result_df = evaluate_quality(documents(spark, rows))

    assert rows_of(result_df.filter("NOT kept"), "doc_id") == [(200,), (201,), (202,)]
    assert result_df.filter("distance IS NULL").isEmpty()


def test_rejects_outliers_for_any_group_size_even_with_tied_features(spark):
    rows, outlier_rows = [], []
    for size in (1, 3, 12, 34, 35, 200):
        ids = range(size * 1000 + 1, size * 1001)
        rows += [(n, make_random_text(n, 100 + n % 1000), "en", size) for n in ids]
        outlier_rows.append(
            (size * 1000, make_random_text(size, 100, "#*$%&|<>"), "en", size)
        )
    outlier_rows.append(
        (
            300_000,
            f"{make_random_text(0, 140)} {make_random_text(0, 60, '0123456789')}",
            "en",
            200,
        )
    )
    outlier_rows.append((400_000, make_random_text(0, 100, "#*$%&|<>"), "rare", 1))

    result_df = evaluate_quality(
        documents(spark, [(*row[:3], str(row[3])) for row in rows + outlier_rows])
    )

    assert rows_of(result_df.filter("NOT kept"), "doc_id") == [
        row[:1] for row in outlier_rows
    ]


def test_moderate_outlier_rejection_depends_on_group_variance(spark):
    def make_text_with_numbers(seed, count):
        return f"{make_random_text(seed, 200 + seed - count)} {make_random_text(seed, count, '0123456789')}"

    rows = [(n, make_text_with_numbers(n, 6 + n % 5), "en", "news") for n in range(60)]
    rows += [
        (100 + n, make_text_with_numbers(n, 5 + n * 37 % 70), "en", "tables")
        for n in range(60)
    ]
    # About 30% digits.
    rows += [
        (200, make_text_with_numbers(30, 69), "en", "news"),
        (201, make_text_with_numbers(30, 69), "en", "tables"),
    ]

    assert rows_of(
        evaluate_quality(documents(spark, rows)).filter("NOT kept"), "doc_id"
    ) == [(200,)]


def test_handles_edge_case_rows(spark):
    short_rows = numbered(
        ["a a a a", "a b c\na b c\n \n \na b c ", "é\xa0é\x0b<#>", "x y z x y"]
    )
    result_df = evaluate_quality(documents(spark, short_rows + make_edge_case_rows()))

    unique_id_rows = short_rows + make_edge_case_rows()[:5]
    assert_matches_sql(
        result_df.filter("doc_id < 9010"), unique_id_rows, definitions.BASE_QUALITY
    )
    assert rows_of(result_df.filter("kept"), "doc_id") == [
        (None,),
        (9004,),
        *[(9010,)] * 3,
    ]
