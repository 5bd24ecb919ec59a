"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fixed-fraction subset of a group's points whose
covariance has the smallest determinant. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), it is
found by concentration steps (C-steps), each of which keeps the points nearest to the previous
estimate. Each block of a group is first fitted from several initial subsets within a single task.
The blocks' best subsets are then pooled, and C-steps over the whole group run as aggregations until
the determinant stops decreasing.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
)

from matchmart.llm.tasks import Columns, map_groups, store
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name

RANDOM_STARTS = 10
TOLERANCE = 1e-3
# Regularization, as a fraction of the resolution. Keeps the covariance invertible when coordinates
# are collinear.
RIDGE = 0.01
# Resolves squared distances near the subset's cutoff to within about 0.5%.
_BINS_PER_DOUBLING = 128


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """MCD estimator for DataFrames with a ``bigint`` ``group`` and an ``array<double>`` ``point``.

    If at least half of a group's points are tied in a coordinate, its fitted variance collapses, so
    the square of that coordinate's ``resolution`` is added to it. Other coordinates take their
    variance from the data, with regularization that fades once points outnumber dimensions.
    """

    resolution: Sequence[float]
    support: float = 0.75
    block_rows: int = 5000

    def estimate(self, points: DataFrame) -> DataFrame:
        """Return ``log_det`` and the ``whitening`` matrix for ``squared_distance``, per ``group``.

        Points are deduplicated within each group so that duplicates cannot dominate the fit.
        """
        points = store(points.select("group", "point").distinct())
        estimates = self._solved(self._block_subsets(points), share=1.0)
        converged_dfs = []
        while not converged_dfs or not estimates.isEmpty():
            estimates = self._solved(self._rings(points, estimates), self.support)
            converged_dfs.append(estimates.filter("settled"))
            estimates = estimates.filter("NOT settled")
        return union_by_name(converged_dfs).drop("settled", "tied")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``point``, using the row's ``whitening``."""
        terms = self._terms
        whitened = (
            " + ".join(
                f"whitening[{row * len(terms) + col}] * {terms[col]}"
                for col in range(row + 2)
            )
            for row in range(len(self.resolution))
        )
        return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))

    @property
    def _terms(self) -> list[str]:
        """SQL terms for ``[1, *point]``. Their products sum to the count, sums and second moments."""
        return ["1D", *(f"point[{i}]" for i in range(len(self.resolution)))]

    @cached_property
    def _edge(self) -> float:
        return chi_square_quantile(self.support, len(self.resolution))

    @cached_property
    def _consistency(self) -> float:
        """Consistency factor for a normal distribution truncated to its central ``support`` mass."""
        return self.support / chi_square_cdf(self._edge, len(self.resolution) + 2)

    def _from_moments(
        self, moments: np.ndarray, tied_mask: int
    ) -> tuple[float, np.ndarray]:
        mean = moments[0, 1:] / moments[0, 0]
        scatter = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
        ridge_factor = max(RIDGE, 1 / (1 + (moments[0, 0] / len(mean)) ** 4))
        std_floors = [
            r if tied_mask >> i & 1 else r * ridge_factor
            for i, r in enumerate(self.resolution)
        ]
        cholesky = np.linalg.cholesky(
            self._consistency * scatter + np.diag(std_floors) ** 2
        )
        inverse = np.linalg.inv(cholesky)
        return 2 * np.log(cholesky.diagonal()).sum(), np.column_stack(
            [-inverse @ mean, inverse]
        )

    def _concentrated(
        self, rows: np.ndarray, subset: np.ndarray, tied_mask: int
    ) -> tuple[float, np.ndarray]:
        subset_size = math.ceil(self.support * len(rows))
        prev_log_det = math.inf
        _, whitening = self._from_moments(subset.T @ subset, tied_mask)
        while True:
            distances = ((rows @ whitening.T) ** 2).sum(axis=1)
            subset = rows[np.argpartition(distances, subset_size - 1)[:subset_size]]
            log_det, whitening = self._from_moments(
                moments := subset.T @ subset, tied_mask
            )
            if prev_log_det - log_det < TOLERANCE / 10:
                return log_det, moments
            prev_log_det = log_det

    def _groups(self, points: DataFrame) -> DataFrame:
        """Return each ``group`` with its number of ``blocks`` and a bitmask of ``tied`` coordinates."""
        by_value = points.select("group", posexplode("point")).groupBy(
            "group", "pos", "col"
        )
        count_aggs = F.sum("count").alias("n"), F.max("count").alias("commonest")
        coordinate_stats = by_value.count().groupBy("group", "pos").agg(*count_aggs)
        tied_mask = expr("sum(if(2 * commonest >= n, shiftleft(1L, pos), 0)) AS tied")
        num_blocks = ceil(F.max("n") / self.block_rows).alias("blocks")
        return store(coordinate_stats.groupBy("group").agg(num_blocks, tied_mask))

    def _block_subsets(self, points: DataFrame) -> DataFrame:
        def fit_block(_: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            block = pa.Table.from_batches(batches)
            rows = np.column_stack(
                [np.ones(len(block)), np.stack(block["point"].to_numpy())]
            )
            rng = np.random.default_rng(0)
            initial_subsets = [rows, np.median(rows, axis=0, keepdims=True)]
            initial_subsets += [
                rng.choice(rows, rows.shape[1]) for _ in range(RANDOM_STARTS)
            ]
            group, tied_mask = (block[name][0].as_py() for name in ("group", "tied"))
            _, best_moments = min(
                (self._concentrated(rows, s, tied_mask) for s in initial_subsets),
                key=lambda fit: fit[0],
            )
            yield [group], [tied_mask], [
                best_moments[np.triu_indices(len(best_moments))]
            ]

        block_key = expr(
            "concat_ws('/', group, pmod(xxhash64(point), blocks)) AS block"
        )
        blocks_df = skew_join(points, self._groups(points), ["group"])
        blocks_df = blocks_df.select("group", "tied", "point", block_key)
        schema = "group BIGINT, tied BIGINT, sums ARRAY<DOUBLE>"
        subsets_df = map_groups(blocks_df, "block", ["point"], fit_block, schema)
        sums = (
            F.sum(F.col("sums")[i]) for i in range(math.comb(len(self._terms) + 1, 2))
        )
        pooled_df = subsets_df.groupBy("group", "tied").agg(array(*sums).alias("sums"))
        return pooled_df.withColumns({"log_det": lit(math.inf), "ring": lit(0)})

    def _rings(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Aggregate point moments by distance bin (``ring``), giving a few hundred rows per group."""
        relative_distance = greatest(
            lit(0.25), least(lit(4), self.squared_distance() / self._edge)
        )
        distance_bin = floor(log2(relative_distance) * _BINS_PER_DOUBLING).alias("ring")
        sums = (
            f"sum({a} * {b})" for a, b in combinations_with_replacement(self._terms, 2)
        )
        return (
            skew_join(points, estimates, ["group"])
            .groupBy("group", "tied", "log_det", distance_bin)
            .agg(expr(f"array({', '.join(sums)}) AS sums"))
        )

    def _solved(self, binned_moments: DataFrame, share: float) -> DataFrame:
        """Fit each group to the nearest ``share`` of its points, prorating the boundary bin."""

        def fit_group(
            group: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Columns]:
            rows = pa.Table.from_batches(batches)
            sums = np.stack(rows["sums"].to_numpy())
            counts = sums[:, 0]
            bin_weights = np.clip(
                (share * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
            )
            upper = np.zeros((len(self._terms),) * 2)
            upper[np.triu_indices(len(upper))] = bin_weights @ sums
            tied_mask = rows["tied"][0].as_py()
            log_det, whitening = self._from_moments(
                upper + np.triu(upper, 1).T, tied_mask
            )
            converged = rows["log_det"][0].as_py() - log_det < TOLERANCE
            yield [group], [tied_mask], [log_det], [whitening.ravel()], [
                bool(converged)
            ]

        schema = "group BIGINT, tied BIGINT, log_det DOUBLE, whitening ARRAY<DOUBLE>, settled BOOLEAN"
        return store(map_groups(binned_moments, "group", ["ring"], fit_group, schema))


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the CDF at ``x > 0`` of a chi-square distribution with ``dof`` degrees of freedom."""
    half_x, shape = x / 2, dof / 2
    log_terms = (
        (shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` at probability ``share`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high
