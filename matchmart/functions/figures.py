"""Column expressions for player match metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from matchmart.functions.text import to_decimal
from matchmart.schemas.star import RATING_TYPE


def is_goalkeeper(position: Column) -> Column:
    """Return whether the position is goalkeeper; false for null or whitespace-padded values."""
    return coalesce(position.isin("G", "g"), lit(False))


def clean_sheet(minutes: Column, conceded: Column) -> Column:
    """Return whether a goalkeeper played without conceding. The feed often sends 0 as null."""
    return (zeroifnull(minutes) > 0) & (zeroifnull(conceded) == 0)


def parse_rating(text: Column) -> Column:
    """Parse a rating to one decimal place; null if it is malformed or not between 0 and 10."""
    rating = to_decimal(text, RATING_TYPE)
    return when(rating.between(0, 10), rating)


def total(figure: str) -> Column:
    """Sum a metric column, keeping its name and treating null as 0."""
    return F.sum(zeroifnull(figure)).alias(figure)


def mean_rating(rating_col: str) -> Column:
    """Return the exact mean of decimal ratings, rounded half up to two places.

    ``avg`` would round to five places first, and that double rounding turns 7.004998 into 7.01.
    """
    sum_tenths = F.sum((col(rating_col) * 10).cast("bigint")).cast("decimal(18,0)")
    return try_divide(sum_tenths, (count(rating_col) * 10).cast("decimal(18,0)")).cast(
        "decimal(4,2)"
    )
