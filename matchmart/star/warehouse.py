"""The persisted star schema: a multi-tenant warehouse for all clubs, keyed by ``club_id``.

Every stored row has lineage columns:

* ``run_id`` and ``delivery_id``: the source of its current values. A late-arriving older run does
  not overwrite them.
* ``first_delivery_id`` and ``first_run_id``: the earliest delivery and run containing its key. The
  row can be referenced from that point on.
* ``created_run_id`` and ``created_at``: the run that inserted it. These are immutable.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from matchmart.functions.text import date_key, date_from_key
from matchmart.operators.counting import rows_per
from matchmart.operators.joining import materialize_keys, filter_by_keys, skew_join
from matchmart.operators.merging import upserted
from matchmart.operators.picking import union_by_name
from matchmart.operators.sequences import with_running_totals
from matchmart.runtime import checkpoint, run_concurrently
from matchmart.schemas.feeds import CLUB_KEY, DELIVERY_KEY
from matchmart.schemas.star import (
    DIM_DATE,
    FACT_GK_STAT,
    FACT_MATCH,
    FACT_PLAYER_STAT,
    TABLES,
    Table,
)
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.layout import MATCH_RANGE_LAYOUT
from matchmart.sources.tables import Feeds, empty_table
from matchmart.sources.versions import Transaction, Version, VersionedFolder
from matchmart.star.build import StarTables, build_star_per_club

_LINEAGE_COLUMNS = (
    "run_id",
    "delivery_id",
    "first_delivery_id",
    "first_run_id",
    "created_run_id",
)
_IS_NEWER_CONDITION = "(new.run_id, new.delivery_id) >= (old.run_id, old.delivery_id)"
_MIN_RUN_ID = -(2**63)
_SURROGATE_KEY_COLUMNS = {
    DIM_DATE: "date_id",
    FACT_MATCH: "date_id",
    FACT_PLAYER_STAT: "stat_id",
    FACT_GK_STAT: "stat_id",
}


def _build_keyed_table(table: Table) -> KeyedTable:
    columns = [
        "club_id BIGINT",
        *(f"{f.name} {f.type}" for f in table.fields if f.stored),
    ]
    if table in _SURROGATE_KEY_COLUMNS:
        columns.insert(1 + len(table.key), f"{_SURROGATE_KEY_COLUMNS[table]} BIGINT")
    columns += [
        *(f"{name} BIGINT" for name in _LINEAGE_COLUMNS),
        "created_at TIMESTAMP",
    ]
    layout = (
        MATCH_RANGE_LAYOUT
        if table.key[0] == "match_id"
        else {"ranged_by": table.key[0]}
    )
    return KeyedTable(table.name, ", ".join(columns), (*CLUB_KEY, *table.key), **layout)


STORED_TABLES = {table: _build_keyed_table(table) for table in TABLES}
LAST_STAT_ID_TABLES = {
    table: KeyedTable(
        f"{table.name}_last_id", "club_id BIGINT, last_id BIGINT", CLUB_KEY
    )
    for table in (FACT_PLAYER_STAT, FACT_GK_STAT)
}


def read_star(version: Version, clubs: DataFrame | None = None) -> StarTables:
    """Read all seven tables at a warehouse version, optionally filtered to the given clubs."""
    return {
        table: keyed_table.read(version, clubs)
        for table, keyed_table in STORED_TABLES.items()
    }


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop the lineage columns from a stored table."""
    return df.drop(*_LINEAGE_COLUMNS, "created_at")


def to_builder_schema(table: Table, df: DataFrame) -> DataFrame:
    """Project a stored table to the builders' schema: ``club_id`` and the persistent fields."""
    if table is FACT_MATCH and "full_date" not in df.columns:
        df = df.withColumn("full_date", date_from_key(col("date_id")))
    return df.select(*CLUB_KEY, *(field.name for field in table.lasting_fields))


def serialize_row_columns(table: Table) -> list[Column]:
    """Return columns for a row's ``table_name``, ``row_key`` and persistent non-key ``fields``."""
    non_key_columns = (
        field.name for field in table.lasting_fields if field.name not in table.key
    )
    return [
        lit(table.name).alias("table_name"),
        concat_ws("/", *table.key).alias("row_key"),
        array(*(col(name).cast("string") for name in non_key_columns)).alias("fields"),
    ]


def get_stored_matches(tables: StarTables) -> DataFrame:
    """Return the stored matches with ``full_date`` and their outfield and goalkeeper row counts."""
    join_key = ["club_id", "match_id"]
    facts = {
        "player_rows": tables[FACT_PLAYER_STAT],
        "keeper_rows": tables[FACT_GK_STAT],
    }
    dates = tables[DIM_DATE].select("club_id", "date_id", "full_date")
    return (
        skew_join(tables[FACT_MATCH], dates, ["club_id", "date_id"], "left")
        .join(rows_per(facts, join_key), join_key, "left")
        .fillna(0, list(facts))
    )


def serialize_stored_records(tables: StarTables) -> DataFrame:
    """Serialize every stored row to the staging text format, with its run and delivery lineage."""
    matches_with_date = tables[FACT_MATCH].withColumn(
        "full_date", date_from_key(col("date_id"))
    )
    return union_by_name(
        df.select(
            *CLUB_KEY,
            *serialize_row_columns(table),
            "run_id",
            "delivery_id",
            "first_delivery_id",
        )
        for table, df in {**tables, FACT_MATCH: matches_with_date}.items()
    )


def merge(txn: Transaction, source_tables: StarTables) -> None:
    """Merge typed rows from any number of deliveries, as if they were loaded sequentially.

    The rows must have the fetch columns, ``delivery_id`` and the table's fields. Keys must be
    unique within a delivery. Missing tables are created.
    """
    _merge_batches(
        txn,
        {table: _deduplicate_by_key(table, df) for table, df in source_tables.items()},
    )


def merge_summary_tables(txn: Transaction, tables: StarTables) -> None:
    """Merge tables that summarize many runs in one row per key, attributed to its ``run_id``.

    Earlier runs may have contained the same keys, so any run loaded later can reference them.
    """
    lineage = [
        "run_id",
        "0L AS delivery_id",
        "0L AS first_delivery_id",
        f"{_MIN_RUN_ID}L AS first_run_id",
        "run_id AS created_run_id",
        "fetched_at AS created_at",
    ]
    batches = {
        t: df.selectExpr(*CLUB_KEY, *t.field_names, *lineage)
        for t, df in tables.items()
    }
    _merge_batches(txn, batches)


def mirror(
    tables: StarTables, folder: VersionedFolder, clubs: DataFrame | None = None
) -> Version:
    """Sync a folder to match the built tables exactly, writing only the differences.

    Mirrored rows have no ``stat_id`` or lineage, so runs cannot be loaded into the folder. If
    ``clubs`` is given, the tables cover only those clubs, and other clubs' rows are left unchanged.
    """
    with folder.change() as txn:

        def sync_table(table: Table) -> None:
            df = to_builder_schema(table, tables[table])
            if table in (DIM_DATE, FACT_MATCH):
                df = df.withColumn("date_id", date_key(col("full_date")))
            empty_df = empty_table(folder.spark, STORED_TABLES[table].schema)
            STORED_TABLES[table].mirror(txn, union_by_name([empty_df, df]), clubs)

        run_concurrently(folder.spark, sync_table, TABLES)
    return folder.current()


def mirror_snapshots(
    feeds: Feeds, cutoff: datetime, folder: VersionedFolder
) -> Iterator[Version]:
    """Mirror the clubs' tables as of ``cutoff`` and then as of now, yielding each version.

    A club's tables depend only on its own feed rows, so only clubs fetched since the cutoff are
    rebuilt, each from its full history.
    """
    yield mirror(build_star_per_club(feeds.fetched_before(cutoff)), folder)
    clubs = materialize_keys(
        union_by_name(
            df.select(*CLUB_KEY) for df in feeds.fetched_since(cutoff)
        ).distinct()
    )
    yield mirror(
        build_star_per_club(Feeds._make(filter_by_keys(df, clubs) for df in feeds)),
        folder,
        clubs,
    )


def count_inserts_per_run(txn: Transaction) -> DataFrame:
    """Count the rows inserted by each delivery merged in ``txn``, based on the written files.

    ``inserted`` covers all tables; ``inserted_updatable`` excludes insert-only tables.
    """
    delivery_exprs = [
        "club_id",
        "created_run_id AS run_id",
        "first_delivery_id AS delivery_id",
    ]
    df = union_by_name(
        keyed_table.last_batch(txn.after).selectExpr(
            *delivery_exprs, f"{not table.insert_only} updatable"
        )
        for table, keyed_table in STORED_TABLES.items()
    )
    return df.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("inserted"), count_if("updatable").alias("inserted_updatable")
    )


def run_sql(
    tables: StarTables, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the star tables as temp views and run a query, binding ``:name`` parameters."""
    for table, df in tables.items():
        df.createOrReplaceTempView(table.name)
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(query, args=dict(parameters or {}))


def _merge_batches(txn: Transaction, batches: StarTables) -> None:
    """Merge tables concurrently. The commit is atomic, so only matches must wait, for date ids."""

    def merge_sequentially(tables: Sequence[Table]) -> None:
        for table in (table for table in tables if table in batches):
            changed_df = _get_changed_rows(txn, table, batches[table])
            if table in LAST_STAT_ID_TABLES:
                _upsert_with_stat_ids(txn, table, changed_df)
            else:
                STORED_TABLES[table].upsert(txn, changed_df)

    date_chain = (DIM_DATE, FACT_MATCH)
    dependency_chains = [
        date_chain,
        *([table] for table in batches if table not in date_chain),
    ]
    run_concurrently(txn.before.spark, merge_sequentially, dependency_chains)


def _get_changed_rows(txn: Transaction, table: Table, batch: DataFrame) -> DataFrame:
    """Return the rows to upsert for a batch with unique keys, deriving or looking up date ids."""
    keyed_table = STORED_TABLES[table]
    if keyed_table.exists(txn.before) or table is FACT_MATCH:
        batch = checkpoint(batch)
    existing_df = keyed_table.lookup(txn.before, batch)
    if table is DIM_DATE:
        batch = batch.withColumn("date_id", date_key(col("full_date")))
    if table is FACT_MATCH:
        batch = _with_date_id(batch, txn.after)
    first_seen_columns = ("first_delivery_id", "first_run_id")
    new_first_seen, old_first_seen = (
        struct(*(f"{side}.{n}" for n in first_seen_columns)) for side in ("new", "old")
    )
    first_seen = least(new_first_seen, when(col("old").isNotNull(), old_first_seen))
    return upserted(
        batch,
        existing_df,
        keyed_table.key,
        update_if="false" if table.insert_only else _IS_NEWER_CONDITION,
        insert_only=("created_run_id", "created_at"),
        combined={name: first_seen[name] for name in first_seen_columns},
    )


def _get_non_key_columns(table: Table) -> list[str]:
    return [name for name in table.field_names if name not in table.key]


def _deduplicate_by_key(table: Table, df: DataFrame) -> DataFrame:
    """Keep each key's row from the latest run and delivery, or the first loaded if insert-only."""
    row = struct("run_id", "delivery_id", *_get_non_key_columns(table))
    first_loaded = min_by(row, struct("delivery_id", "run_id"))
    latest = max_by(row, struct("run_id", "delivery_id"))
    deduplicated_df = df.groupBy(*CLUB_KEY, *table.key).agg(
        (first_loaded if table.insert_only else latest).alias("winner"),
        F.min(struct("delivery_id", "run_id", "fetched_at")).alias("inserter"),
    )
    return deduplicated_df.selectExpr(
        "* EXCEPT (winner, inserter)",
        "winner.*",
        "inserter.delivery_id AS first_delivery_id",
        "inserter.run_id AS first_run_id",
        "inserter.run_id AS created_run_id",
        "inserter.fetched_at AS created_at",
    )


def _with_date_id(matches: DataFrame, version: Version) -> DataFrame:
    """Look up ``date_id``. It is null unless the club's date existed as of the match's delivery."""
    join_key = STORED_TABLES[DIM_DATE].key
    dates = STORED_TABLES[DIM_DATE].lookup(
        version, matches.select(*join_key).distinct()
    )
    dates = dates.selectExpr(
        *join_key, "date_id", "(first_delivery_id, first_run_id) AS known_since"
    )
    return skew_join(matches, dates, join_key, "left").withColumn(
        "date_id", expr("IF(known_since <= (delivery_id, run_id), date_id, NULL)")
    )


def _upsert_with_stat_ids(
    txn: Transaction, table: Table, changed_df: DataFrame
) -> None:
    """Upsert the rows, assigning new ones the next values in their club's ``stat_id`` sequence.

    Two 64-bit ids cannot be packed into one, and hashes collide at billions of rows. Numbering in
    load order gives the same ids regardless of how the runs are split across loads.
    """
    last_id_table = LAST_STAT_ID_TABLES[table]
    load_order = ["first_delivery_id", "created_run_id", *table.key]
    numbered_df = with_running_totals(
        changed_df, CLUB_KEY, load_order, {"serial": expr("int(stat_id IS NULL)")}
    )
    previous_last_ids = last_id_table.lookup(
        txn.before, numbered_df.select(*CLUB_KEY).distinct()
    )
    stat_id = expr("coalesce(stat_id, coalesce(last_id, 0) + serial)")
    with_ids_df = skew_join(
        numbered_df, previous_last_ids, CLUB_KEY, "left"
    ).withColumn("stat_id", stat_id)
    new_last_ids = with_ids_df.groupBy(*CLUB_KEY).agg(
        expr("max(greatest(stat_id, last_id)) AS last_id")
    )
    writes = {STORED_TABLES[table]: with_ids_df, last_id_table: new_last_ids}
    run_concurrently(
        txn.before.spark, lambda target: target.upsert(txn, writes[target]), writes
    )
