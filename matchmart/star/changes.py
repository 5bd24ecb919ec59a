"""Change data feed between two stored versions of a warehouse.

Only keys written between the versions are compared, so a weekly change feed costs about as much
as the weekly load. Lineage columns are ignored: a row that a later run redelivered with the same
values does not count as changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchmart.operators.comparing import diff_snapshots
from matchmart.operators.picking import union_by_name
from matchmart.runtime import run_concurrently
from matchmart.schemas.feeds import CLUB_KEY
from matchmart.schemas.star import TABLES, Table
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star.build import StarTables
from matchmart.star.warehouse import STORED_TABLES, to_builder_schema

CHANGE_FEED_SCHEMA = """club_id BIGINT, table_name STRING, row_key STRING, change STRING,
    column_names ARRAY<STRING>, old_values ARRAY<STRING>, new_values ARRAY<STRING>"""

_CHANGE_FEED_DATASET = "changes"


def diff_tables(from_version: Version, to_version: Version) -> StarTables:
    """Return each table's changed keys, with their values in the ``old`` and ``new`` structs."""

    def diff_table(table: Table) -> DataFrame:
        old_df, new_df = (
            to_builder_schema(table, df)
            for df in STORED_TABLES[table].between(from_version, to_version)
        )
        return diff_snapshots(old_df, new_df, STORED_TABLES[table].key)

    return dict(zip(TABLES, run_concurrently(to_version.spark, diff_table, TABLES)))


def find_changed_clubs(from_version: Version, to_version: Version) -> DataFrame:
    """Return each distinct ``club_id`` that has a changed row in any table."""
    return union_by_name(
        df.select(*CLUB_KEY) for df in diff_tables(from_version, to_version).values()
    ).distinct()


def write_change_feed(
    from_version: Version, to_version: Version, folder: VersionedFolder
) -> None:
    """Overwrite the feed in ``folder`` with all tables' changes, with keys and values as strings.

    Updates list only the changed columns. Both version numbers are saved in the folder's progress.
    """
    feed_df = union_by_name(
        _to_change_records(table, df)
        for table, df in diff_tables(from_version, to_version).items()
    )
    with folder.change(from_scratch=True) as txn:
        feed_df.write.parquet(txn.replace(_CHANGE_FEED_DATASET))
        txn.after.progress.update(
            from_version=from_version.number, to_version=to_version.number
        )


def read_change_feed(version: Version) -> DataFrame:
    """Read the changes written by ``write_change_feed``."""
    return version.table(_CHANGE_FEED_DATASET, CHANGE_FEED_SCHEMA)


def apply_change_feed(replica: StarTables, feed_df: DataFrame) -> StarTables:
    """Apply a change feed to a consumer's replica of some or all tables of the earlier version."""
    return {
        table: _apply_table_changes(table, to_builder_schema(table, df), feed_df)
        for table, df in replica.items()
    }


def _to_change_records(table: Table, diff_df: DataFrame) -> DataFrame:
    value_columns = [
        field.name for field in table.lasting_fields if field.name not in table.key
    ]
    cell_exprs = (
        f"('{c}' AS name, string(old.{c}) AS before, string(new.{c}) AS after)"
        for c in value_columns
    )
    is_changed = "cell -> old IS NULL OR new IS NULL OR NOT cell.before <=> cell.after"
    cells_df = diff_df.withColumn(
        "cells", expr(f"filter(array({', '.join(cell_exprs)}), {is_changed})")
    )
    return cells_df.selectExpr(
        "club_id",
        f"'{table.name}' AS table_name",
        f"concat_ws('/', {', '.join(table.key)}) AS row_key",
        "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update')) AS change",
        "cells.name AS column_names",
        "IF(old IS NULL, NULL, cells.before) AS old_values",
        "IF(new IS NULL, NULL, cells.after) AS new_values",
    )


def _apply_table_changes(table: Table, df: DataFrame, feed_df: DataFrame) -> DataFrame:
    column_types = {field.name: field.type for field in table.lasting_fields}
    key_exprs = (
        f"CAST(split_part(row_key, '/', {index}) AS {column_types[name]}) AS {name}"
        for index, name in enumerate(table.key, 1)
    )
    changes_df = feed_df.filter(col("table_name") == table.name).selectExpr(
        *CLUB_KEY,
        *key_exprs,
        "change",
        "map_from_arrays(column_names, new_values) AS given",
    )
    value_exprs = (
        f"IF(map_contains_key(given, '{name}'), CAST(given['{name}'] AS {dtype}), {name}) AS {name}"
        for name, dtype in column_types.items()
    )
    joined_df = df.join(changes_df, [*CLUB_KEY, *table.key], "full")
    return joined_df.filter("NOT change <=> 'delete'").selectExpr(
        *CLUB_KEY, *value_exprs
    )
