"""Ordered window operations that scale to groups of any size.

A standard window sorts each group in a single task. Here rows are range-partitioned by group *and*
sort order, which splits a large group into consecutive partitions (slices) of normal size. Windows
run within a slice, and the small amount of state needed from earlier slices is carried over
separately.

``order_by`` must define a total order within each group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from matchmart.operators.joining import skew_join
from matchmart.operators.picking import SortOrder, top_n_per_group
from matchmart.runtime import checkpoint

SLICE = "_slice"
POSITION = "_position"
_GROUP = "_group"


def slice_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by ``order_by``, adding the partition ID ``SLICE`` and a ``POSITION``.

    Positions increase with ``order_by`` and are consecutive within a slice. The checkpoint fixes
    the sampled partition boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_exprs = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_exprs))


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum of each non-null amount, including the current row."""
    sliced_df = slice_by_range(df, [*by, *order_by]).withColumn(_GROUP, struct(*by))
    offset_cols = {name: f"_carried_{name}" for name in amounts}

    prior_slices_window = (
        Window.partitionBy(_GROUP)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(SLICE, _GROUP)
        .agg(
            *(
                F.sum(amount).alias(offset_cols[name])
                for name, amount in amounts.items()
            )
        )
        .withColumns(
            {
                column: F.sum(column).over(prior_slices_window)
                for column in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )

    running_window = (
        Window.partitionBy(SLICE, *by)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(amount).over(running_window) + zeroifnull(offset_cols[name])
        for name, amount in amounts.items()
    }
    # Only a slice's first group can start in an earlier slice, so each has at most one offset row.
    return (
        sliced_df.join(broadcast(offsets_df), [SLICE, _GROUP], "left")
        .withColumns(running_totals)
        .drop(SLICE, POSITION, _GROUP, *offset_cols.values())
    )


def numbered(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, output_col: str = "seq"
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group."""
    return with_running_totals(df, by, order_by, {output_col: lit(1)})


def with_row_number(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add an ``int`` row number ``seq`` using a standard window, for groups known to be small."""
    return df.withColumn(
        "seq", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def with_lookback_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend on at most ``lookback`` preceding rows of the group.

    The last rows of each slice are replicated into the following slices. Boundaries are sampled
    from the data, so only the last slice can be empty and an overlap of ``lookback`` slices is
    enough.
    """
    sliced_df = slice_by_range(df, [*by, *order_by])
    tails_df = top_n_per_group(
        sliced_df, [SLICE], [desc(POSITION)], lookback, "_borrowed"
    )
    overlap_df = tails_df.withColumn(
        SLICE, expr(f"explode(sequence({SLICE} + 1, {SLICE} + {lookback}))")
    )
    return (
        sliced_df.unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(
            dict(build_columns(Window.partitionBy(SLICE, *by).orderBy(POSITION)))
        )
        .filter("_borrowed IS NULL")
        .drop(SLICE, POSITION, "_borrowed")
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``columns`` (null for a group's first row)."""
    row_struct = struct(*columns)
    return with_lookback_columns(
        df, by, order_by, 1, lambda window: {"previous": lag(row_struct).over(window)}
    )


def with_rows_ahead(
    df: DataFrame, by: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add ``ahead``, the number of rows in the group with lexicographically higher ``score_cols``.

    Ties are aggregated first, so only distinct scores are sorted.
    """
    join_key = struct(*by, *score_cols).alias("_standing")
    tie_counts_df = df.groupBy(*by, *score_cols).agg(count("*").alias("_tied"))
    scores_desc = [desc(column) for column in score_cols]
    running_counts_df = with_running_totals(
        tie_counts_df, by, scores_desc, {"_reached": col("_tied")}
    )
    ahead_df = running_counts_df.select(join_key, expr("_reached - _tied AS ahead"))
    return skew_join(df.select("*", join_key), ahead_df, ["_standing"]).drop(
        "_standing"
    )
