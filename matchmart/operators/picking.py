"""Top-N selection, deduplication and merging of rows by key.

Spark plans a ``row_number`` filtered to a small limit as ``WindowGroupLimit``, which applies the
limit per key in each input partition *before* the shuffle. Even a hot key that holds a third of
the table therefore sends only a few rows per partition to its reducer.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, zeroifnull

from matchmart.operators.joining import MAX_BROADCAST_VALUES
from matchmart.runtime import checkpoint_with_metrics

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")


def first_per_group(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group, without filling its nulls from later rows."""
    return top_n_per_group(df, by, order_by, 1, "_place").drop("_place")


def latest_per_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the most recently fetched row of each group."""
    return first_per_group(df, by, [desc("ord")])


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate fetched rows by ``ord``."""
    # In batch mode, a window shuffles nested rows intact, whereas dropDuplicates unpacks them.
    return (
        df.dropDuplicates(["ord"])
        if df.isStreaming
        else first_per_group(df, ["ord"], ["ord"])
    )


def deduplicate_wide_fetches(
    df: DataFrame, max_duplicate_keys: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Like ``deduplicate_fetches``, for wide rows that are cheap to re-read, such as a stored feed.

    Rows are counted by ``ord`` first, so only duplicates are shuffled. If more than
    ``max_duplicate_keys`` values repeat, which is too many to broadcast, all rows are shuffled.
    """
    dedup_key = zeroifnull("ord")
    counts_df = df.groupBy(dedup_key.alias("_repeated")).count()
    duplicate_keys_df = counts_df.filter("count > 1").select("_repeated")
    duplicate_keys_df, metrics = checkpoint_with_metrics(
        duplicate_keys_df, rows=count("*")
    )
    if not metrics["rows"]:
        return df
    if metrics["rows"] > max_duplicate_keys:
        return deduplicate_fetches(df)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys_df), dedup_key == col("_repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(deduplicate_fetches(duplicates_df))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_latest_run(
    sources: Sequence[DataFrame], by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Merge sources into one row per key, preferring the latest run and then the first source.

    ``order_by`` breaks ties between rows from the same source and run.
    """
    candidates_df = union_by_name(
        df.withColumn("_source", lit(priority)) for priority, df in enumerate(sources)
    )
    return first_per_group(
        candidates_df, by, [desc("run_id"), "_source", *order_by]
    ).drop("_source")


def merge_by_source_priority(
    sources: Sequence[DataFrame], by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return, for each key, the last row by ``order_by`` from the first source with that key."""
    candidates_df = union_by_name(
        df.withColumn("_source", lit(priority)) for priority, df in enumerate(sources)
    )
    return first_per_group(candidates_df, by, ["_source", *map(desc, order_by)]).drop(
        "_source"
    )
