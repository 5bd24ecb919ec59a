"""Skew-tolerant joins and filtering by key sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from matchmart.runtime import checkpoint_with_metrics

# Maximum size (rows times columns) of a key set that is broadcast.
MAX_BROADCAST_VALUES = 3_000_000


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to a table with few rows per key, spreading hot keys across tasks.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if its runtime size allows, and
    otherwise splits skewed partitions. However, it only splits a join that reads both sides
    directly from a shuffle and whose partitioning no downstream operator relies on. That excludes
    the common case where ``lookup_df`` was just aggregated by the same key. Adding the key's hash
    to the join key gives the join its own partitioning, at the cost of one extra shuffle of the
    smaller side.
    """
    hash_sql = f"xxhash64({', '.join(key)}) AS _key_hash"
    skewed_df = skewed_df.selectExpr("*", hash_sql)
    lookup_df = lookup_df.selectExpr("*", hash_sql)
    return skewed_df.join(lookup_df, ["_key_hash", *key], how).drop("_key_hash")


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow key set so that joins against it can avoid shuffling the other side.

    AQE only discovers that one side is small after it has started shuffling both, so the keys are
    counted up front and given a broadcast hint. A key set that is too large is shuffled as usual.
    """
    keys_df, metrics = checkpoint_with_metrics(keys_df, rows=count("*"))
    if not metrics["rows"]:
        return keys_df.limit(0)
    return (
        broadcast(keys_df)
        if metrics["rows"] * len(keys_df.columns) <= MAX_BROADCAST_VALUES
        else keys_df
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that match ``keys_df`` null-safely, or the rest with ``left_anti``."""
    aliased_keys_df = keys_df.toDF(*(f"_{column}" for column in keys_df.columns))
    join_condition = " AND ".join(
        f"{column} <=> _{column}" for column in keys_df.columns
    )
    return df.join(aliased_keys_df, expr(join_condition), how)
