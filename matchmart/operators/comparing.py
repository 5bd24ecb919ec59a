"""Compare two snapshots of a table with unique keys. Keys and values are compared null-safely."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on ``key``.

    Non-key columns are packed into the structs ``old`` and ``new``, each of which is null if that
    snapshot lacks the key.
    """
    value_cols = [column for column in new_df.columns if column not in key]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        aliased_keys = (col(column).alias(f"_{side}_{column}") for column in key)
        return df.select(*aliased_keys, struct(*value_cols).alias(side))

    # Flat key columns are smaller to shuffle and faster to sort than a struct key.
    join_condition = " AND ".join(f"_old_{column} <=> _new_{column}" for column in key)
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), expr(join_condition), "full"
    )
    return joined_df.selectExpr(
        *(f"coalesce(_old_{c}, _new_{c}) AS {c}" for c in key), "old", "new"
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``join_snapshots`` that were inserted, deleted or updated."""
    return join_snapshots(old_df, new_df, key).filter("NOT old <=> new")
