"""Exact decimal arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.schema import MONEY_TOTAL_TYPE


def line_amount() -> Column:
    """Return quantity times unit price. This is gross revenue, so the discount is not applied."""
    return F.col("quantity") * F.col("unit_price")


def to_money_total(total: Column) -> Column:
    return total.cast(MONEY_TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, or null if the count is zero.

    High-precision decimal division first rounds to six places, so 0.0049999 would become 0.01. Truncating
    the quotient to three places avoids this double rounding and keeps the digit that determines the result.
    """
    thousandth = F.lit(Decimal("0.001"))
    return to_money_total(
        F.call_function("div", total, F.nullif(count, F.lit(0)) * thousandth)
        * thousandth
    )
