"""Exact k-nearest-neighbour search for low-dimensional points.

The space is recursively split at quantiles into cells with equal numbers of points. Searching a
point's own cell gives an upper bound on the distance to its true neighbours, and only the other
cells within that radius are then searched. Each task holds one cell in memory at a time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, size

from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name, top_n_per_group
from matchmart.runtime import checkpoint, checkpoint_with_metrics, spool

_SPLIT_FANOUT = 4
# Maximum offset applied when assigning points to cells, so that equal coordinates can be split.
_JITTER = 1e-9


def nearest_neighbours(
    points_df: DataFrame, k: int, cell_size: int = 1024
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``seq``, ``other`` and ``distance``.

    ``points_df`` has a unique ``id`` and a ``point`` array of standardised doubles, and should be
    cheap to re-read.
    """
    # Search for one extra neighbour because a point also matches itself. Only that many duplicates
    # of a point need to be indexed, and the results for the first apply to the rest.
    num_candidates = k + 1
    index_df, levels = _partition_into_cells(
        top_n_per_group(points_df, ["point"], ["id"], num_candidates, "twin"), cell_size
    )
    queries_df = index_df.where("twin = 1").withColumn("radius", lit(float("inf")))

    own_cell_df = checkpoint(_search_cells(queries_df, index_df, num_candidates))
    radius_sql = (
        f"coalesce(get(distances, {num_candidates - 1}), radius) + {2 * _JITTER}"
    )
    radius_queries_df = own_cell_df.selectExpr(
        "id", "point", "cell AS home", f"{radius_sql} AS radius"
    )
    other_cells_df = _search_cells(
        _find_cells_in_radius(radius_queries_df, levels).where("cell != home"),
        index_df,
        num_candidates,
    )

    pairs_df = union_by_name([own_cell_df, other_cells_df]).selectExpr(
        "point", "radius", "inline(arrays_zip(others, distances)) AS (other, distance)"
    )
    pairs_df = pairs_df.where("distance <= radius")
    nearest_df = top_n_per_group(
        pairs_df, ["point"], ["distance", "other"], num_candidates, "_place"
    )
    candidates_df = skew_join(points_df, nearest_df, ["point"]).where("id != other")
    return top_n_per_group(
        candidates_df, ["id"], ["distance", "other"], k, "seq"
    ).select("id", "seq", "other", "distance")


def _jittered_coordinate(axis: int | str) -> str:
    return f"point[{axis}] + {_JITTER} * xxhash64(id) / {2.0**63}"


def _partition_into_cells(
    points_df: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell``, and the split axes and boundaries for each level."""
    points_df, metrics = checkpoint_with_metrics(
        points_df.selectExpr("*", "0L AS cell"),
        size=count("*"),
        axes=F.max(size("point")),
    )
    percentages_sql = ", ".join(str(i / _SPLIT_FANOUT) for i in range(1, _SPLIT_FANOUT))
    levels = []
    while metrics["size"] > cell_size * _SPLIT_FANOUT ** len(levels):
        quantiles_sql = ", ".join(
            f"percentile_approx({_jittered_coordinate(axis)}, array({percentages_sql}), 1000)"
            for axis in range(metrics["axes"])
        )
        widest_axis_sql = f"""array_max(transform(array({quantiles_sql}), (cuts, axis) ->
            struct(array_max(cuts) - array_min(cuts) AS width, axis AS axis, cuts AS cuts)))"""
        splits_df = points_df.groupBy("cell").agg(expr(f"{widest_axis_sql} AS widest"))
        levels.append(spool(splits_df.select("cell", "widest.axis", "widest.cuts")))
        child_index_sql = (
            f"size(filter(cuts, cut -> cut < {_jittered_coordinate('axis')}))"
        )
        assigned_df = skew_join(points_df, levels[-1], ["cell"])
        assigned_df = assigned_df.withColumn(
            "cell", expr(f"cell * {_SPLIT_FANOUT} + {child_index_sql}")
        )
        points_df = checkpoint(assigned_df.drop("axis", "cuts"))
    return points_df, levels


def _find_cells_in_radius(queries_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per query point and ``cell`` within ``radius``, with per-axis distances."""
    axis_distance_sql = "greatest(gap, get(cuts, part - 1) - point[axis], point[axis] - get(cuts, part))"
    child_cell_exprs = {
        "cell": expr(f"cell * {_SPLIT_FANOUT} + part"),
        "gaps": expr(
            f"transform(gaps, (gap, along) -> IF(along = axis, {axis_distance_sql}, gap))"
        ),
    }
    queries_df = queries_df.selectExpr(
        "*", "0L AS cell", "array_repeat(0D, size(point)) AS gaps"
    )
    for splits_df in levels:
        queries_df = (
            skew_join(queries_df, splits_df, ["cell"])
            .selectExpr("*", f"explode(sequence(0, {_SPLIT_FANOUT - 1})) AS part")
            .withColumns(child_cell_exprs)
            .where("reduce(gaps, 0D, (sum, gap) -> sum + gap * gap) <= radius * radius")
            .drop("axis", "cuts", "part")
        )
    return queries_df


def _search_cells(queries_df: DataFrame, index_df: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest indexed points in each query's cell (``others``, ``distances``)."""

    def find_nearest(
        queries_pdf: pd.DataFrame, index_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        query_points = np.stack(queries_pdf["point"])
        index_points = np.stack(index_pdf["point"])
        sq_distances = np.zeros((len(query_points), len(index_points)))
        for axis in range(query_points.shape[1]):
            sq_distances += (
                np.subtract.outer(query_points[:, axis], index_points[:, axis]) ** 2
            )
        nearest_idx = np.argpartition(
            sq_distances, range(min(k, len(index_points))), axis=1
        )[:, :k]
        return queries_pdf.drop(columns="visiting").assign(
            others=list(index_pdf["id"].to_numpy()[nearest_idx]),
            distances=list(
                np.sqrt(np.take_along_axis(sq_distances, nearest_idx, axis=1))
            ),
        )

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_cell, index_pdf = None, None
        for batch in batches:
            for (cell, is_query), pdf in batch.groupby(
                ["cell", "visiting"], sort=False
            ):
                if not is_query:
                    current_cell, index_pdf = cell, (
                        pd.concat([index_pdf, pdf]) if cell == current_cell else pdf
                    )
                elif cell == current_cell:
                    yield find_nearest(pdf, index_pdf)

    combined_df = index_df.selectExpr(
        "cell", "id", "point", "0D AS radius", "false AS visiting"
    ).union(queries_df.selectExpr("cell", "id", "point", "radius", "true"))
    schema = """cell BIGINT, id BIGINT, point ARRAY<DOUBLE>, radius DOUBLE,
        others ARRAY<BIGINT>, distances ARRAY<DOUBLE>"""
    index_first_df = combined_df.repartition("cell").sortWithinPartitions(
        "cell", "visiting"
    )
    return index_first_df.mapInPandas(search_partition, schema)
