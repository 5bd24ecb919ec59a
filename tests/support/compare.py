"""Helpers for comparing query results regardless of row order."""

import json
from collections import Counter

import duckdb

from matchmart.definitions import with_shared_ctes
from tests.support.rows import INPUT_TABLES


def _normalize_value(column, value):
    if column == "item":
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def _to_row_tuples(table):
    columns = zip(table.column_names, table.columns)
    return zip(
        *(
            [_normalize_value(name, v) for v in values.to_pylist()]
            for name, values in columns
        )
    )


def to_row_multiset(table):
    """Return a Counter of an Arrow table's normalized rows."""
    return Counter(_to_row_tuples(table))


def rows_of(rows, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    row_tuples = _to_row_tuples((rows.select(*columns) if columns else rows).toArrow())
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_sql(data_dir, sql):
    """Run DuckDB SQL over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def select(data_dir, sql):
    """Run SQL that may reference the shared CTEs, such as ``games``, and return row tuples."""
    return [
        tuple(row.values())
        for row in run_duckdb_sql(data_dir, with_shared_ctes(sql)).to_pylist()
    ]
