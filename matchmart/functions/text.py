"""Parsers from strings to typed values. Malformed input yields null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    dayofmonth,
    greatest,
    least,
    length,
    lower,
    make_date,
    month,
    regexp_extract,
    substring,
    substring_index,
    when,
    year,
    zeroifnull,
)

# Spark's casts are more lenient than these formats, so strings are validated before casting.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_WHOLE_NUMBER_PATTERN = r"\A\s*[+-]?\d+(\.0*)?\s*\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_DIGITS = r"[+-]?[\d.]+"
_EXPONENT = r"[eE]([+-]?\d+)"
_PADDED_INTEGER_PATTERN = r"(?U)\A\s*([+]?[0-9]+)\s*\z"


def to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_whole_number(text: Column) -> Column:
    """Return whether the string is a whole number of any size, including forms like ``2.0``."""
    return text.rlike(_WHOLE_NUMBER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether the string is a decimal number of any size."""
    return text.rlike(_NUMBER_PATTERN)


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse a whole number as ``int`` or ``bigint``, preserving full 64-bit precision."""
    return when(
        is_whole_number(text), substring_index(text, ".", 1).try_cast(integer_type)
    )


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number, rounding half up to the type's scale; null on overflow."""
    # Clamp the exponent: beyond this bound any mantissa gives zero or overflows, and the cast stalls.
    max_exponent = length(text) + 40
    exponent = zeroifnull(regexp_extract(text, _EXPONENT, 1).try_cast("double"))
    clamped_exponent = greatest(-max_exponent, least(max_exponent, exponent)).cast(
        "int"
    )
    mantissa = regexp_extract(text, _DIGITS, 0)
    clamped_text = concat_ws(
        "e", mantissa, when(mantissa.rlike("[1-9]"), clamped_exponent)
    )
    # Casting a missing exponent would throw and catch an exception for nearly every number.
    number = when(text.rlike("[eE]"), clamped_text).otherwise(text)
    return when(is_number(text), number.try_cast(decimal_type))


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return when(lower(text).isin("true", "false"), text.try_cast("boolean"))


def to_type(text: Column, data_type: str) -> Column:
    """Parse a string as one of the warehouse's data types."""
    if data_type == "string":
        return text
    if data_type == "date":
        return to_date(text)
    if data_type == "boolean":
        return to_boolean(text)
    if data_type.startswith("decimal"):
        return to_decimal(text, data_type)
    return to_integer(text, data_type)


def match_date(kickoff: Column) -> Column:
    """Parse a kickoff's local date from its first ten characters, ignoring the UTC offset."""
    return to_date(substring(kickoff, 1, 10))


def matchweek(label: Column) -> Column:
    """The integer after the last hyphen of a label such as ``Regular Season - 5``."""
    return regexp_extract(
        substring_index(label, "-", -1), _PADDED_INTEGER_PATTERN, 1
    ).try_cast("int")


def date_key(date: Column) -> Column:
    """Return a date's stable ``yyyyMMdd`` integer key, such as 20240825."""
    return (year(date) * 10000 + month(date) * 100 + dayofmonth(date)).cast("bigint")


def date_from_key(key: Column) -> Column:
    """Convert a key produced by ``date_key`` back to a date."""
    return make_date(
        *(part.cast("int") for part in (key / 10_000, key / 100 % 100, key % 100))
    )
