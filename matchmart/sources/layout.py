"""Parquet layout helpers that enable data skipping for filters on key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# A page is the smallest unit that a Parquet reader can skip.
PAGE_ROWS = 1024
# A feed may assign each league a block of match ids, so a week's matches span one range per league.
MATCH_RANGE_LAYOUT = {"ranged_by": "match_id", "stretches": 256}


def range_partition_and_sort(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort rows across partitions. Later columns split up skewed values of the first column."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def lookup_writer_options(columns: Sequence[str]) -> dict[str, str]:
    """Return writer options for small pages, and Bloom filters where a column has no dictionary."""
    options = {
        "parquet.page.row.count.limit": str(PAGE_ROWS),
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "8"
    return options
