"""Strict parsing of numbers and dates from strings. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches ``pattern``. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits, ignoring surrounding spaces."""
    return F.when(is_full_match(text, " *[+-]?[0-9]+ *"), text.try_cast("bigint"))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number with an optional decimal point and exponent, rounded to the scale of ``data_type``."""
    # Rounding 1e-99999999 digit by digit would take minutes, so short-circuit such values to zero.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    value = F.when(is_near_zero, F.lit("0")).otherwise(text).try_cast(data_type)
    return F.when(is_full_match(text, f" *[+-]?{UNSIGNED_NUMBER_PATTERN} *"), value)


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date with a four-digit year and optionally zero-padded month and day."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
        text.try_cast("date"),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``. Empty strings become null for every type."""
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    if data_type == "bigint":
        return parse_integer(text)
    if data_type == "date":
        return parse_date(text)
    if data_type == "tinyint":
        return parse_decimal(text, "decimal(3,0)").try_cast(data_type)
    return parse_decimal(text, data_type)
