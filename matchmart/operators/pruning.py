"""Runtime join filters that are pushed down to Parquet scans.

Spark's built-in runtime filters evaluate rows after reading them. A predicate on literals is
instead checked against each row group's statistics, dictionary and Bloom filter and against each
page's min/max bounds, so data that cannot match is never read.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

# Default limit on ranges per column, and the limit on grid cells collected to build them.
MAX_RANGES = 32
_MAX_GRID_CELLS = 4096
# Beyond MAX_RANGES, split only at gaps at least this wide; narrower ones rarely skip a page.
_WIDE_GAP = 32

# SQL templates that convert each supported type to and from bigint.
_BIGINT_CONVERSIONS = {
    "int": ("bigint({})", "int({})"),
    "bigint": ("{}", "{}"),
    "date": ("bigint(unix_date({}))", "date_from_unix_date(int({}))"),
    "timestamp": ("unix_micros({})", "timestamp_micros({})"),
}


def build_pruning_filter(
    keys_df: DataFrame,
    columns: Sequence[str],
    range_limits: Mapping[str, int] | None = None,
) -> Column:
    """Build a predicate on ``columns`` that matches all of ``keys_df`` with few false positives.

    Use it to prune a scan before the exact join. Small value sets become equality predicates, which
    Bloom filters require; larger sets are covered by ranges that exclude the widest gaps. String
    columns are not filtered. ``range_limits`` overrides ``MAX_RANGES`` per column, for values that
    fall into many separate clusters.
    """
    dtypes = dict(keys_df.dtypes)
    conversions = {
        c: _BIGINT_CONVERSIONS[dtypes[c]]
        for c in columns
        if dtypes[c] in _BIGINT_CONVERSIONS
    }
    if not conversions:
        return lit(True)
    bigints_sql = ", ".join(
        to_bigint.format(column) for column, (to_bigint, _) in conversions.items()
    )
    cells = _compute_grid_cells(
        keys_df.selectExpr(f"posexplode(array({bigints_sql})) AS (place, value)")
    )

    conditions = []
    for col_index, (column, (_, from_bigint)) in enumerate(conversions.items()):
        column_cells = [(low, high) for index, low, high in cells if index == col_index]
        non_null_cells = sorted(cell for cell in column_cells if cell != (None, None))
        merged_ranges = _merge_cells_into_ranges(
            non_null_cells, (range_limits or {}).get(column, MAX_RANGES)
        )
        ranges = [
            tuple(from_bigint.format(f"{bound}L") for bound in bounds)
            for bounds in merged_ranges
        ]
        null_condition = (
            f"{column} IS NULL" if len(non_null_cells) < len(column_cells) else "false"
        )
        conditions.append(f"({null_condition} OR {_within(column, ranges)})")
    return expr(" AND ".join(conditions))


def _within(column: str, ranges: list[tuple[str, str]]) -> str:
    """Build a SQL predicate for membership in sorted ranges, using binary search for long lists."""
    if len(ranges) > MAX_RANGES:
        lower = ranges[: len(ranges) // 2]
        upper = ranges[len(ranges) // 2 :]
        lower_condition = f"{column} <= {lower[-1][1]} AND ({_within(column, lower)})"
        return f"{lower_condition} OR {column} >= {upper[0][0]} AND ({_within(column, upper)})"
    conditions = (
        (
            f"{column} = {low}"
            if low == high
            else f"{column} >= {low} AND {column} <= {high}"
        )
        for low, high in ranges
    )
    return " OR ".join(conditions) or "false"


def _compute_grid_cells(values_df: DataFrame) -> list[tuple]:
    """Collect ``(place, min, max)`` for each cell of the finest grid within ``_MAX_GRID_CELLS``."""
    for shift in range(0, 64, 8):
        grid = values_df.groupBy("place", shiftright("value", shift).alias("cell"))
        cells = (
            grid.agg(F.min("value"), F.max("value"))
            .drop("cell")
            .take(_MAX_GRID_CELLS + 1)
        )
        if len(cells) <= _MAX_GRID_CELLS:
            return cells
    raise ValueError("A covering filter takes at most 15 columns.")


def _merge_cells_into_ranges(
    cells: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    gaps = {i: cells[i][0] - cells[i - 1][1] for i in range(1, len(cells))}
    widest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: max_ranges - 1]
    split_indices = (
        i
        for rank, i in enumerate(widest_gap_indices, 1)
        if rank < MAX_RANGES or gaps[i] >= _WIDE_GAP
    )
    boundaries = sorted({0, *split_indices, len(cells)})
    return [(cells[start][0], cells[end - 1][1]) for start, end in pairwise(boundaries)]
