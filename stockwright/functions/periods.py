"""Calendar period helpers. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DateTimeLike = str | date | datetime

# Sentinel bounds for open-ended ranges.
EARLIEST, LATEST = datetime.min, datetime.max

DAILY, MONTHLY, QUARTERLY, YEARLY = GRAINS = ("DAILY", "MONTHLY", "QUARTERLY", "YEARLY")
PERIOD_COLUMNS = ["period_type", "period_start"]

_TRUNC_UNIT_BY_GRAIN = {MONTHLY: "month", QUARTERLY: "quarter", YEARLY: "year"}
_MONTHS_BY_GRAIN = {MONTHLY: 1, QUARTERLY: 3, YEARLY: 12}


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a datetime. Dates map to midnight."""
    return datetime.fromisoformat(str(value))


def as_date(value: DateTimeLike) -> date:
    return as_datetime(value).date()


def timestamp_ntz_literal(value: DateTimeLike) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(str(as_datetime(value))).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.concat(
        F.substring_index(F.col(column).cast("string"), ":", 1), F.lit(":00")
    ).cast("timestamp_ntz")


def in_time_range(column: str, start: DateTimeLike, end: DateTimeLike) -> Column:
    """Return the predicate ``start <= column < end`` in a form that can be pushed down to the Parquet scan."""
    return (F.col(column) >= timestamp_ntz_literal(start)) & (
        F.col(column) < timestamp_ntz_literal(end)
    )


def explode_days(start_date: DateTimeLike, end_date: DateTimeLike) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(
        F.sequence(
            F.lit(as_date(start_date)),
            F.lit(as_date(end_date)),
            F.expr("INTERVAL 1 DAY"),
        )
    )


def period_start(grain: str, column: str) -> Column:
    """Return the first day of the period containing a date or timestamp."""
    return (
        truncate_to_day(column)
        if grain == DAILY
        else F.trunc(truncate_to_day(column), _TRUNC_UNIT_BY_GRAIN[grain])
    )


def period_end() -> Column:
    """Return the exclusive end date of the period identified by ``period_type`` and ``period_start``."""
    end = F.when(F.col("period_type") == DAILY, F.date_add("period_start", 1))
    for grain, months in _MONTHS_BY_GRAIN.items():
        end = end.when(
            F.col("period_type") == grain, F.add_months("period_start", months)
        )
    return end


def explode_periods(column: str, grains: Sequence[str] = GRAINS) -> Column:
    """Generate one row per grain, with the ``period_type`` and ``period_start`` of the period containing ``column``."""
    periods = [
        F.struct(
            F.lit(grain).alias("period_type"),
            period_start(grain, column).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def next_period_start(grain: str, start: date) -> date:
    """Return the first day after the period that begins on ``start``."""
    if grain == DAILY:
        return start + timedelta(days=1)
    years, month = divmod(start.month - 1 + _MONTHS_BY_GRAIN[grain], 12)
    return date(start.year + years, month + 1, 1)
