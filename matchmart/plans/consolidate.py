"""Consolidate all clubs' feeds into one club-neutral star schema, separate from their warehouses.

No rows are rejected. Orphaned foreign keys stay in their rows and are reported in the ``orphans``
dataset alongside the tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchmart.operators.joining import materialize_keys, skew_join
from matchmart.operators.picking import union_by_name
from matchmart.runtime import run_concurrently
from matchmart.schemas.star import Table
from matchmart.sources.keyed import KeyedTable
from matchmart.sources.tables import Feeds
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star import neutral
from matchmart.star.build import StarTables
from matchmart.star.warehouse import serialize_row_columns

_KEYED_TABLES = {
    table: KeyedTable(
        table.name, ", ".join(f"{f.name} {f.type}" for f in table.fields), table.key
    )
    for table in neutral.TABLES
}
_ORPHANS_DATASET = "orphans"
_ORPHANS_SCHEMA = """table_name STRING, row_key STRING, column_name STRING, parent_table STRING,
    parent_id BIGINT"""


def consolidate(feeds: Feeds, folder: VersionedFolder) -> None:
    """Atomically replace the seven tables and the ``orphans`` dataset in ``folder``."""
    tables = neutral.build_neutral_star(feeds)
    with folder.change(from_scratch=True) as txn:
        run_concurrently(
            folder.spark, lambda t: _KEYED_TABLES[t].upsert(txn, tables[t]), tables
        )
        _find_orphans(read_tables(txn.after)).write.parquet(
            txn.replace(_ORPHANS_DATASET)
        )


def read_tables(version: Version) -> StarTables:
    """Read the stored tables, keyed by their definitions in ``star.neutral``."""
    return {
        table: keyed_table.read(version) for table, keyed_table in _KEYED_TABLES.items()
    }


def read_rows_as_text(version: Version) -> DataFrame:
    """Read every stored row serialized as ``table_name``, ``row_key`` and non-key ``fields``."""
    return union_by_name(
        df.select(*serialize_row_columns(table))
        for table, df in read_tables(version).items()
    )


def orphans(version: Version) -> DataFrame:
    """Read the foreign keys that have no parent row, with the row and column that hold each."""
    return version.table(_ORPHANS_DATASET, _ORPHANS_SCHEMA)


def _find_orphans(tables: StarTables) -> DataFrame:
    """Find foreign keys that have no parent row.

    Distinct IDs are checked first, so fact rows are joined only to the few that are missing.
    """

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        stack_args = [
            f"'{f.name}', '{f.parent}', {f.name}" for f in table.fields if f.parent
        ]
        stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, parent_table, parent_id)"
        return (
            tables[table]
            .select(*serialize_row_columns(table), expr(stack_sql))
            .drop("fields")
        )

    child_tables = [
        table for table in tables if any(field.parent for field in table.fields)
    ]
    parent_names = {field.parent for table in child_tables for field in table.fields}
    foreign_keys_df = union_by_name(map(unpivot_foreign_keys, child_tables)).filter(
        "parent_id IS NOT NULL"
    )
    parent_keys_df = union_by_name(
        df.selectExpr(f"'{table.name}' AS parent_table", f"{table.key[0]} AS parent_id")
        for table, df in tables.items()
        if table.name in parent_names
    )
    missing_keys_df = (
        foreign_keys_df.select(*parent_keys_df.columns)
        .distinct()
        .join(parent_keys_df, parent_keys_df.columns, "left_anti")
    )
    return skew_join(
        foreign_keys_df,
        materialize_keys(missing_keys_df),
        parent_keys_df.columns,
        "left_semi",
    )
