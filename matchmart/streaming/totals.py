"""Incremental sums with retractions, for streams where newer rows correct earlier ones.

A streaming aggregation cannot retract values. The latest row per key is therefore stored alongside
the totals, so that its contribution can be subtracted when a newer row replaces it. Each
micro-batch writes only the affected keys and groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from matchmart.operators.merging import paired
from matchmart.operators.picking import first_per_group, union_by_name
from matchmart.runtime import checkpoint
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.versions import Transaction


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintains ``totals`` as the sums of ``amounts`` over ``current``, grouped by ``totals.key``.

    For each key of ``current``, only the latest row according to ``order`` is included.
    """

    current: KeyedTable
    totals: KeyedTable
    amounts: Sequence[str]
    order: Sequence[str]

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        """Update both tables from a batch with the same schema as ``current``."""
        key, order = self.current.key, self.order
        latest_df = checkpoint(
            first_per_group(batch, key, [desc(column) for column in order])
        )
        new_order, old_order = (
            struct(*(f"{side}.{column}" for column in order)) for side in ("new", "old")
        )
        joined_df = paired(latest_df, self.current.lookup(txn.before, latest_df), key)
        joined_df = checkpoint(
            joined_df.filter(col("old").isNull() | (new_order > old_order))
        )

        additions = joined_df.select(*key, "new.*")
        retractions = joined_df.filter("old IS NOT NULL").select(*key, "old.*")
        retractions = retractions.withColumns(
            {name: -col(name) for name in self.amounts}
        )
        deltas = checkpoint(self._sum([additions, retractions]))
        existing_totals = self.totals.lookup(txn.before, deltas)

        self.current.upsert(txn, additions)
        self.totals.upsert(txn, self._sum([deltas, existing_totals]))

    def _sum(self, dfs: Sequence[DataFrame]) -> DataFrame:
        grouped = union_by_name(dfs).groupBy(*self.totals.key)
        return grouped.agg(*(F.sum(name).alias(name) for name in self.amounts))
