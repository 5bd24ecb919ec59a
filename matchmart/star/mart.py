"""The data mart: a read-optimized copy of the star schema, registered in the Spark catalog.

* The statistics facts and ``dim_player`` are bucketed by club and player, so they join without a
  shuffle. A large club is distributed across all buckets.
* All three facts are partitioned by ``period``, the football year of the match date.
* Rows are sorted by club, and Bloom filters or dictionaries let readers skip row groups when
  filtering by match or player.

Each version has its own tables in the database. Views with unversioned names, such as
``fact_match``, point to the most recently written or registered version. Nothing is ever dropped.
"""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod

from matchmart.operators.joining import skew_join
from matchmart.operators.pruning import build_pruning_filter
from matchmart.runtime import (
    run_concurrently,
    get_state_partition_count,
    checkpoint_with_metrics,
    spool,
)
from matchmart.schemas.feeds import CLUB_KEY
from matchmart.schemas.star import (
    DIM_PLAYER,
    FACT_GK_STAT,
    FACT_MATCH,
    FACT_PLAYER_STAT,
    TABLES,
    Table,
)
from matchmart.sources import files
from matchmart.sources.layout import range_partition_and_sort, lookup_writer_options
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star.build import StarTables
from matchmart.star.warehouse import read_star

PERIOD_COLUMN = "period"
# Flags hot keys: players with too many rows for one bucket. Absent if there are no hot keys.
HOT_KEY_COLUMN = "busy"
HOT_KEY_ROW_THRESHOLD = 1_000_000

_PLAYER_KEY = ["club_id", "player_id"]
_MATCH_KEY = ["club_id", "match_id"]
_STATISTICS_FACTS = (FACT_PLAYER_STAT, FACT_GK_STAT)
_BUCKETED_TABLES = (DIM_PLAYER, *_STATISTICS_FACTS)
_BUCKET_COUNT_KEY = "mart_buckets"


def write_mart(
    tables: StarTables,
    mart: VersionedFolder,
    database: str | None = None,
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> Version:
    """Overwrite the mart with ``tables``, which must have ``club_id`` and their persisted fields."""
    spark = mart.spark
    facts = (FACT_MATCH, *_STATISTICS_FACTS)
    tables = {table: df.select(*_column_types(table)) for table, df in tables.items()}
    tables |= zip(
        facts, run_concurrently(spark, lambda fact: spool(tables[fact]), facts)
    )
    tables[FACT_MATCH] = tables[FACT_MATCH].withColumn(PERIOD_COLUMN, _football_year())

    with mart.change(from_scratch=True) as txn:
        num_buckets = txn.after.progress[_BUCKET_COUNT_KEY] = get_state_partition_count(
            spark
        )

        def write_table(table: Table) -> None:
            df = tables[table]
            if table in _STATISTICS_FACTS:
                periods_df = tables[FACT_MATCH].select(*_MATCH_KEY, PERIOD_COLUMN)
                df = skew_join(
                    _flag_hot_keys(df, busy_rows), periods_df, _MATCH_KEY, "left"
                )
                txn.after.progress[f"{table.name}_{HOT_KEY_COLUMN}"] = int(
                    HOT_KEY_COLUMN in df.columns
                )
            files.make_folder(spark, txn.replace(table.name))
            table_name = _register_table(txn.after, table, database)
            partition_columns = _partition_columns(txn.after, table)
            rebalanced_df = _rebalance_for_write(
                df, table, list(partition_columns), num_buckets
            )
            rebalanced_df.select(
                *_column_types(table), *partition_columns
            ).write.insertInto(table_name)

        run_concurrently(spark, write_table, TABLES)
    register_tables(txn.after, database)
    return txn.after


def register_tables(version: Version, database: str | None = None) -> StarTables:
    """Expose a stored version as ``<database>.<table>`` views, in this or a later application."""
    for table in TABLES:
        view_name = f"{database or default_database_name(version)}.{table.name}"
        table_name = _register_table(version, table, database)
        version.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {table_name}"
        )
    return open_star(version, database)


def default_database_name(version: Version) -> str:
    """Return the mart's default database name, derived from its folder path."""
    return f"mart_{crc32(files.qualify_path(version.spark, version.root).encode()):08x}"


def is_mart(version: Version) -> bool:
    """Return whether the version belongs to a mart rather than a warehouse."""
    return _BUCKET_COUNT_KEY in version.progress


def open_star(version: Version, database: str | None = None) -> StarTables:
    """Return the seven tables of a mart or warehouse version."""
    if not is_mart(version):
        return read_star(version)
    return {
        table: version.spark.table(_register_table(version, table, database))
        for table in TABLES
    }


def join_players(
    fact_df: DataFrame, players_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a statistics fact to its players, using a bucketed join if it comes from a mart."""
    if PERIOD_COLUMN not in fact_df.columns:
        return skew_join(fact_df, players_df, _PLAYER_KEY, how)
    if HOT_KEY_COLUMN not in fact_df.columns:
        return fact_df.join(players_df.hint("merge"), _PLAYER_KEY, how)
    regular_df, hot_df = (
        fact_df.filter(col(HOT_KEY_COLUMN) == is_hot).drop(HOT_KEY_COLUMN)
        for is_hot in (False, True)
    )
    return join_players(regular_df, players_df, how).unionByName(
        skew_join(hot_df, players_df, _PLAYER_KEY, how)
    )


def prune_by_dates(fact_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Prune the fact's files or pages that cannot match the given ``dim_date`` rows.

    For a mart, Spark applies dynamic partition pruning on the dates' periods. This requires a
    broadcast; ``dim_date`` itself may be too large for one, but there are fewer than 10,000 years.
    """
    if PERIOD_COLUMN in fact_df.columns:
        periods_df = dates_df.select(_football_year().alias(PERIOD_COLUMN)).distinct()
        return fact_df.join(broadcast(periods_df), PERIOD_COLUMN, "left_semi")
    if "date_id" in fact_df.columns:
        return fact_df.filter(build_pruning_filter(dates_df, ["date_id"]))
    return fact_df


def _football_year() -> Column:
    """Return the starting year of the football year (July to June) containing ``full_date``."""
    return expr("year(full_date) - int(month(full_date) < 7)")


def _column_types(table: Table) -> dict[str, str]:
    return {
        "club_id": "bigint",
        **{field.name: field.type for field in table.lasting_fields},
    }


def _partition_columns(version: Version, table: Table) -> dict[str, str]:
    columns = (
        {PERIOD_COLUMN: "int"} if table in (FACT_MATCH, *_STATISTICS_FACTS) else {}
    )
    return columns | (
        {HOT_KEY_COLUMN: "boolean"}
        if version.progress.get(f"{table.name}_{HOT_KEY_COLUMN}")
        else {}
    )


def _flag_hot_keys(fact_df: DataFrame, busy_rows: int) -> DataFrame:
    hot_keys_df = fact_df.groupBy(*_PLAYER_KEY).count().filter(col("count") > busy_rows)
    hot_keys_df, counts = checkpoint_with_metrics(hot_keys_df, players=count("*"))
    if not counts["players"]:
        return fact_df
    joined_df = skew_join(fact_df, hot_keys_df, _PLAYER_KEY, "left")
    return joined_df.withColumn(HOT_KEY_COLUMN, col("count").isNotNull())


def _rebalance_for_write(
    df: DataFrame, table: Table, partition_columns: Sequence[str], num_buckets: int
) -> DataFrame:
    if table not in _BUCKETED_TABLES:
        return range_partition_and_sort(df, [*partition_columns, *CLUB_KEY, *table.key])
    # Give each task whole buckets to keep the file count low. Spark still splits oversized ones.
    bucket_id = pmod(F.hash(*_PLAYER_KEY), lit(num_buckets))
    return df.withColumn("_bucket", bucket_id).hint(
        "rebalance", "_bucket", *partition_columns
    )


def _register_table(version: Version, table: Table, database: str | None) -> str:
    """Register the version's table in the catalog if it is missing, and return its name."""
    spark, (path,) = version.spark, version.paths(table.name)
    database = database or default_database_name(version)
    table_name = f"{database}.{table.name}_{path.rpartition('/')[2].replace('-', '_')}"
    if spark.catalog.tableExists(table_name):
        return table_name

    def build_location_clause(folder: str) -> str:
        escaped_path = (
            files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"

    partition_columns = _partition_columns(version, table)
    columns_ddl = ", ".join(
        map(" ".join, (_column_types(table) | partition_columns).items())
    )
    options = ", ".join(
        f"'{k}' '{v}'" for k, v in lookup_writer_options(table.key).items()
    )
    clauses = [
        f"({columns_ddl}) USING parquet OPTIONS ({options})",
        build_location_clause(path),
    ]
    if partition_columns:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_columns)})")
    if table in _BUCKETED_TABLES:
        bucket_key = ", ".join(_PLAYER_KEY)
        num_buckets = version.progress[_BUCKET_COUNT_KEY]
        clauses.append(
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS"
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {build_location_clause(version.root)}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {' '.join(clauses)}")
    if partition_columns and files.list_names(spark, path):
        spark.catalog.recoverPartitions(table_name)
    return table_name
