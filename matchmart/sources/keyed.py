"""Parquet tables with one row per key, stored in a versioned folder.

An upsert writes only the changed rows, which supersede older rows with the same key at read time
(merge-on-read). Files and their pages are clustered by id range, and a lookup pushes its key ranges
down to the scan. Ids increase over time, globally or within each league's id block, so a weekly
batch touches only the latest pages: merge cost scales with batch size rather than table size.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from matchmart.operators.comparing import diff_snapshots
from matchmart.operators.joining import materialize_keys, filter_by_keys
from matchmart.operators.picking import first_per_group
from matchmart.operators.pruning import MAX_RANGES, build_pruning_filter
from matchmart.runtime import run_concurrently, checkpoint_with_metrics
from matchmart.sources.layout import range_partition_and_sort, lookup_writer_options
from matchmart.sources.tables import empty_table
from matchmart.sources.versions import (
    Transaction,
    Version,
    VersionedFolder,
    version_from_path,
)


@dataclass(frozen=True)
class KeyedTable:
    """A table defined by its name, schema and key. Key comparisons are null-safe.

    Rows are sorted by the ``ranged_by`` key column, then by the remaining key columns.
    ``stretches`` is the maximum number of disjoint ranges a lookup can prune to; above that limit,
    the closest ranges are merged and the gaps between them are also read.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    ranged_by: str | None = None
    stretches: int = MAX_RANGES

    def exists(self, version: Version) -> bool:
        """Return whether the table has been written as of ``version``."""
        return bool(version.paths(self.name))

    def read(self, version: Version, key_filter: DataFrame | None = None) -> DataFrame:
        """Read the table as of ``version``; return a typed, empty DataFrame if never written.

        ``key_filter`` holds values for some key columns and restricts the result to matching rows.
        """
        paths = version.paths(self.name)
        base_df, delta_df = (
            self._scan(version.spark, subset) for subset in (paths[:1], paths[1:])
        )
        if key_filter is not None:
            base_df = filter_by_keys(base_df, key_filter)
            delta_df = filter_by_keys(delta_df, key_filter)
        if len(paths) <= 1:
            return base_df
        latest_delta_df = (
            delta_df if len(paths) == 2 else self._newest(_with_version(delta_df))
        )
        return self._filter(base_df, delta_df, "left_anti").unionByName(latest_delta_df)

    def lookup(self, version: Version, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``, which should be cheap to re-read."""
        return (
            self._lookups([version], keys_df)[0]
            if self.exists(version)
            else self.read(version)
        )

    def between(self, from_version: Version, to_version: Version) -> list[DataFrame]:
        """Return the rows of both versions, excluding keys that cannot have changed.

        Unless the table was rewritten, only keys written between the two versions are included.
        """
        old_paths = from_version.paths(self.name)
        new_paths = to_version.paths(self.name)
        if old_paths == new_paths:
            return [self._empty(to_version.spark)] * 2
        if old_paths[:1] != new_paths[:1]:
            return [self.read(from_version), self.read(to_version)]
        delta_df = self._scan(to_version.spark, sorted(set(old_paths) ^ set(new_paths)))
        key_filter = materialize_keys(delta_df.select(self.key[0]).distinct())
        if new_paths[: len(old_paths)] != old_paths:
            return self._lookups([from_version, to_version], delta_df, key_filter)
        latest_df = (
            delta_df
            if len(new_paths) == len(old_paths) + 1
            else self._newest(_with_version(delta_df))
        )
        return [*self._lookups([from_version], delta_df, key_filter), latest_df]

    def last_batch(self, version: Version) -> DataFrame:
        """Return the most recently written batch of rows."""
        return self._scan(version.spark, version.paths(self.name)[-1:])

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._write(df, txn.extend(self.name))

    def mirror(
        self, txn: Transaction, df: DataFrame, key_filter: DataFrame | None = None
    ) -> None:
        """Sync the table, or the subset selected by ``key_filter`` (see ``read``), to match ``df``.

        The table is rewritten only if keys were deleted. A new table keeps the partitioning of
        ``df``, because range partitioning would evaluate it twice: pages are clustered by key
        range, but file ranges overlap.
        """
        if not self.exists(txn.before):
            return self._write(df, txn.extend(self.name), across_files=False)
        existing_df = self.read(txn.before)
        diff_df, counts = checkpoint_with_metrics(
            diff_snapshots(
                self.read(txn.before, key_filter), df.to(existing_df.schema), self.key
            ),
            all=count("*"),
            present=count("new"),
        )
        upserts_df = diff_df.filter("new IS NOT NULL").select(*self.key, "new.*")
        if counts["present"] < counts["all"]:
            unchanged_df = self._filter(existing_df, diff_df, "left_anti")
            self._write(unchanged_df.unionByName(upserts_df), txn.replace(self.name))
        elif counts["present"]:
            self.upsert(txn, upserts_df)

    def compact(self, txn: Transaction) -> None:
        """Rewrite the table without its superseded rows, so that reading it is a plain scan."""
        if len(txn.before.paths(self.name)) > 1:
            self._write(self.read(txn.before), txn.replace(self.name))

    def _empty(self, spark: SparkSession) -> DataFrame:
        return empty_table(spark, self.schema)

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty(spark)
        )

    def _lookups(
        self,
        versions: Sequence[Version],
        keys_df: DataFrame,
        key_filter: DataFrame | None = None,
    ) -> list[DataFrame]:
        keys_df = keys_df.to(self._empty(keys_df.sparkSession).select(*self.key).schema)
        pruning_filter = build_pruning_filter(
            keys_df, self.key, {self.ranged_by or self.key[0]: self.stretches}
        )

        def lookup_in_version(version: Version) -> DataFrame:
            df = self._candidates(version, pruning_filter)
            if key_filter is not None:
                df = filter_by_keys(df, key_filter)
            df = self._filter(df, keys_df, "left_semi")
            return (
                self._newest(df)
                if version.paths(self.name)[1:]
                else df.drop("_version")
            )

        return [lookup_in_version(version) for version in versions]

    def _candidates(self, version: Version, pruning_filter: Column) -> DataFrame:
        return _with_version(
            self._scan(version.spark, version.paths(self.name))
        ).filter(pruning_filter)

    def _write(self, df: DataFrame, path: str, across_files: bool = True) -> None:
        sort_columns = sorted(self.key, key=lambda column: column != self.ranged_by)
        conformed_df = df.to(self._empty(df.sparkSession).schema)
        if across_files:
            sorted_df = range_partition_and_sort(conformed_df, sort_columns)
        else:
            sorted_df = conformed_df.sortWithinPartitions(*sort_columns)
        sorted_df.write.options(**lookup_writer_options(self.key)).parquet(path)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.key, [desc("_version")]).drop("_version")

    def _filter(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return filter_by_keys(df, keys_df.select(*self.key), how)


def compact(folder: VersionedFolder, tables: Iterable[KeyedTable]) -> None:
    """Compact the tables that have changed since their last full write."""
    with folder.change() as txn:
        run_concurrently(folder.spark, lambda table: table.compact(txn), tables)


def _with_version(df: DataFrame) -> DataFrame:
    return df.withColumn("_version", version_from_path())
