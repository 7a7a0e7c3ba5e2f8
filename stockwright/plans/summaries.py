"""Jobs that build, store and serve sales summaries by calendar period."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import (
    DAILY,
    EARLIEST,
    GRAINS,
    LATEST,
    MONTHLY,
    PERIOD_COLUMNS,
    QUARTERLY,
    YEARLY,
    DateTimeLike,
    as_date,
    as_datetime,
    truncate_to_day,
    next_period_start,
)
from stockwright.operators import summaries
from stockwright.operators.groups import union_by_name
from stockwright.operators.sales import filter_categorised, product_sales
from stockwright.operators.summaries import (
    SUMMARY_COLUMNS,
    with_period_flag,
    is_overall,
    summarise,
)
from stockwright.plans.common import (
    SALES_TABLES,
    read_dated_lines,
    read_product_names,
    with_surrogate_ids,
)
from stockwright.schema import (
    DATE_TYPE,
    MONEY_TOTAL_TYPE,
    SALES_SUMMARIES,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import materialize

# Results of the most recent summary audit.
SUMMARY_FINDINGS = Table(
    "summary_findings",
    make_fields(
        period_type=TEXT_TYPE,
        period_start=DATE_TYPE,
        finding=TEXT_TYPE,
        differences=TEXT_TYPE,
        stored_revenue=MONEY_TOTAL_TYPE,
        expected_revenue=MONEY_TOTAL_TYPE,
    ),
    key=("period_type", "period_start"),
)

_CATEGORY_SUMMARIES_FLAG_KEY = "summaries/per_category"
_SUMMARIES_SOURCE_VERSION_KEY = "summaries/complete_for"


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: DateTimeLike | None = None,
) -> DataFrame:
    """Build and store the sales summary of one day, or of all days."""
    return _summarise_grain(
        Store(spark, data_dir, store_dir), DAILY, as_date(day) if day else None
    )


def monthly_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Build and store the sales summary of one month, or of all months."""
    return _summarise_grain(
        Store(spark, data_dir, store_dir),
        MONTHLY,
        _get_period_start(year, month, months=1),
    )


def quarterly_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Build and store the sales summary of one quarter, or of all quarters."""
    return _summarise_grain(
        Store(spark, data_dir, store_dir),
        QUARTERLY,
        _get_period_start(year, quarter, months=3),
    )


def yearly_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
) -> DataFrame:
    """Build and store the sales summary of one year, or of all years."""
    return _summarise_grain(
        Store(spark, data_dir, store_dir),
        YEARLY,
        None if year is None else date(year, 1, 1),
    )


def backfill_summaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Rebuild the daily summaries from ``start`` to ``end``, and every month, quarter and year active in that range.

    A period is active if at least one of its daily summaries falls entirely within the range. Active periods
    are rebuilt in full, even if they extend beyond the range. Returns the summary table.
    """
    store = Store(spark, data_dir, store_dir)
    first_day = as_date(start)
    last_day = first_day + timedelta(days=(as_datetime(end) - as_datetime(start)).days)
    full_year_lines_df = read_dated_lines(
        store, start=date(first_day.year, 1, 1), end=date(last_day.year + 1, 1, 1)
    )
    sales_df = product_sales(full_year_lines_df)
    candidates_df = materialize(summarise(sales_df, read_product_names(store)))

    is_daily = F.col("period_type") == DAILY
    active_periods_df = summaries.active_periods(
        candidates_df.filter(is_daily).selectExpr("period_start AS sales_day"),
        start,
        end,
    )
    is_day_in_range = is_daily & F.col("period_start").between(first_day, last_day)
    should_rebuild = is_day_in_range | F.col("listed")
    replace_summaries(
        store,
        with_period_flag(candidates_df, active_periods_df, "listed").filter(
            should_rebuild
        ),
        is_overall() & should_rebuild,
        active_periods_df,
    )
    return read_summaries(store)


def current_period_summaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: DateTimeLike | None = None,
) -> DataFrame:
    """Rebuild the day, month, quarter and year that contain ``now`` (default: the current time).

    Intended to run nightly. Returns the summary table, including each row's id and creation timestamp.
    """
    store = Store(spark, data_dir, store_dir, now or datetime.now())
    today = store.run_time.date()
    periods_df = summaries.get_distinct_periods(
        spark.range(1, numPartitions=1).select(F.lit(today).alias("sales_day"))
    )
    sales_df = product_sales(
        read_dated_lines(
            store, start=date(today.year, 1, 1), end=date(today.year + 1, 1, 1)
        )
    )
    replace_summaries(
        store,
        build_summaries(store, sales_df, periods=periods_df),
        F.col("listed"),
        periods_df,
    )
    stored_df = store.read(SALES_SUMMARIES).filter(is_overall())
    return stored_df.select(
        *PERIOD_COLUMNS,
        "summary_id",
        *SUMMARY_COLUMNS[len(PERIOD_COLUMNS) :],
        "created_at",
    )


def summary_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored summaries with the orders and lines, and repair stale, missing and orphaned rows.

    Returns the findings from before the repair. Correct rows keep their id and creation timestamp.
    """
    store = Store(spark, data_dir, store_dir)
    expected_df = materialize(
        summarise(product_sales(read_dated_lines(store)), read_product_names(store))
    )
    with store.step():
        store.replace(
            SUMMARY_FINDINGS,
            summaries.compare_summaries(read_summaries(store), expected_df),
        )
        mismatches_df = store.read(SUMMARY_FINDINGS).filter(
            F.col("finding") != "CURRENT"
        )
        replace_summaries(
            store,
            expected_df.join(mismatches_df, PERIOD_COLUMNS, "left_semi"),
            is_overall() & F.col("listed"),
            mismatches_df,
        )
        if not store.mark(_CATEGORY_SUMMARIES_FLAG_KEY):
            mark_summaries_complete(store)
    return store.read(SUMMARY_FINDINGS)


def active_periods(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """List the months, quarters and years that a backfill of the range would rebuild (dry run)."""
    store = Store(spark, data_dir, store_dir)
    lines_df = read_dated_lines(store, start=start, end=end)
    categorised_lines_df = lines_df.join(
        filter_categorised(read_product_names(store)), "product_id", "left_semi"
    )
    return summaries.active_periods(
        categorised_lines_df.select(
            truncate_to_day("order_date").alias("sales_day")
        ).distinct(),
        start,
        end,
    )


def sales_chart_data(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    period_type: str | None = None,
    start: DateTimeLike = EARLIEST,
    end: DateTimeLike = LATEST,
    category_id: int | None = None,
) -> DataFrame:
    """Return the stored summaries whose period falls entirely within a date range, as one series per grain.

    Incomplete or stale summaries are rebuilt first. Per-category rows are produced by ``category_summaries``.
    """
    store = Store(spark, data_dir, store_dir)
    ensure_summaries(store)
    return summaries.get_chart_series(
        store.read(SALES_SUMMARIES), period_type, start, end, category_id
    )


def category_summaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store summaries per category at all four grains, for the chart's category filter."""
    store = Store(spark, data_dir, store_dir)
    has_category = F.col("category_id").isNotNull()
    summaries_df = summaries.summarise_categories(
        product_sales(read_dated_lines(store)), read_product_names(store)
    )
    with store.step():
        replace_summaries(store, summaries_df, has_category)
        store.set_mark(_CATEGORY_SUMMARIES_FLAG_KEY, 1)
    return (
        store.read(SALES_SUMMARIES).filter(has_category).select(*summaries_df.columns)
    )


def period_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute sales totals at all four grains, including periods with no categorised order lines."""
    return summaries.period_totals(read_dated_lines(Store(spark, data_dir, store_dir)))


def top_sellers_by_period(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """List the best-selling product names and category names of every day, month, quarter and year."""
    store = Store(spark, data_dir, store_dir)
    return summaries.rank_top_sellers(
        product_sales(read_dated_lines(store)), read_product_names(store), places
    )


def read_summaries(store: Store) -> DataFrame:
    """Return the stored overall summaries, excluding per-category and per-product rows."""
    return store.read(SALES_SUMMARIES).filter(is_overall()).select(*SUMMARY_COLUMNS)


def ensure_summaries(store: Store, daily_sales_table: Table | None = None) -> None:
    """Rebuild all summaries from the order lines or ``daily_sales_table``, unless they are complete and up to date."""
    if store.mark(_SUMMARIES_SOURCE_VERSION_KEY) != store.state_of(*SALES_TABLES):
        sales_df = (
            store.read(daily_sales_table)
            if daily_sales_table
            else product_sales(read_dated_lines(store))
        )
        with store.step():
            replace_summaries(store, build_summaries(store, sales_df), F.lit(True))
            mark_summaries_complete(store)


def mark_summaries_complete(store: Store) -> None:
    """Record that all periods are summarised. Any later write to orders, lines or the catalogue invalidates this."""
    store.set_mark(_SUMMARIES_SOURCE_VERSION_KEY, store.state_of(*SALES_TABLES))


def build_summaries(
    store: Store,
    sales_df: DataFrame,
    grains: Sequence[str] = GRAINS,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Build the overall sales summaries, plus per-category summaries if they are enabled for the store."""
    builders = (
        [summarise, summaries.summarise_categories]
        if store.mark(_CATEGORY_SUMMARIES_FLAG_KEY)
        else [summarise]
    )
    return union_by_name(
        builder(sales_df, read_product_names(store), grains, periods)
        for builder in builders
    )


def replace_summaries(
    store: Store,
    new_df: DataFrame,
    replace_where: Column,
    periods: DataFrame | None = None,
) -> None:
    """Replace the stored rows matching ``replace_where`` with ``new_df``, assigning new ids and the run timestamp.

    ``replace_where`` may reference the ``listed`` column, which flags rows whose period is in ``periods``. Rows are
    deleted by predicate, regardless of what ``new_df`` contains, so a period that no longer has sales is removed.
    """
    stored_df = store.read(SALES_SUMMARIES)
    retained_df = (
        (
            stored_df
            if periods is None
            else with_period_flag(stored_df, periods, "listed")
        )
        .filter(~replace_where)
        .drop("listed")
    )
    with store.step():
        inserts_df = SALES_SUMMARIES.conform(
            with_surrogate_ids(store, new_df, "summary_id"), store.run_time
        )
        store.replace(SALES_SUMMARIES, retained_df.unionByName(inserts_df))


def _summarise_grain(store: Store, grain: str, start: date | None) -> DataFrame:
    period_filter = F.col("period_type") == grain
    end = None
    if start:
        period_filter &= F.col("period_start") == start
        end = next_period_start(grain, start)
    sales_df = product_sales(read_dated_lines(store, start=start, end=end), grain)
    replace_summaries(
        store,
        summarise(sales_df, read_product_names(store), [grain]),
        is_overall() & period_filter,
    )
    return read_summaries(store).filter(period_filter)


def _get_period_start(year: int | None, number: int | None, months: int) -> date | None:
    if (year is None) != (number is None):
        raise ValueError(
            "Give both the year and the period's number in it, or neither."
        )
    return None if year is None else date(year, (number - 1) * months + 1, 1)
