"""Sales reporting jobs. All are read-only except the fact table build."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.periods import (
    EARLIEST,
    LATEST,
    MONTHLY,
    DateTimeLike,
    as_date,
    next_period_start,
    in_time_range,
)
from stockwright.operators import analysis, sales, sketches, stock_reports
from stockwright.plans.common import (
    mark_facts_current,
    read_dated_lines,
    read_product_names,
    read_valued_orders,
)
from stockwright.schema import (
    INVENTORY,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    SALES_FACTS,
    SUPPLIERS,
)
from stockwright.sources.store import Store


def sales_analysis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike = EARLIEST,
    end: DateTimeLike = LATEST,
) -> DataFrame:
    """Rank the sales from ``start`` to ``end`` by revenue, with each row's previous and next revenue.

    Both bounds are inclusive timestamps, so a date passed as ``end`` includes only 00:00:00 of that day.
    """
    store = Store(spark, data_dir, store_dir)
    return analysis.rank_sales(
        _read_lines_between(store, start, end), read_product_names(store)
    )


def product_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike = EARLIEST,
    end: DateTimeLike = LATEST,
) -> DataFrame:
    """Return the same aggregates as ``sales_analysis``, with the order timestamp and without ranking."""
    store = Store(spark, data_dir, store_dir)
    return analysis.aggregate_sales_by_timestamp(
        _read_lines_between(store, start, end), read_product_names(store)
    )


def sales_fact_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    month: DateTimeLike | None = None,
) -> DataFrame:
    """Build the denormalized order line fact table, partitioned by month, either in full or for the given month.

    After a full build, jobs that need dated lines read them from this table until orders or lines are next
    written. This avoids the join with the orders and enables partition pruning by month.
    """
    store = Store(spark, data_dir, store_dir)
    facts = sales.build_sales_facts(
        store.read(ORDER_HEADERS), store.read(ORDER_DETAILS), read_product_names(store)
    )
    if month is None:
        with store.step():
            store.replace(SALES_FACTS, facts)
            mark_facts_current(store)
    else:
        month_start = as_date(month).replace(day=1)
        in_month = in_time_range(
            "order_date", month_start, next_period_start(MONTHLY, month_start)
        )
        store.rewrite(SALES_FACTS, [month_start], lambda _: facts.filter(in_month))
    return store.read(SALES_FACTS)


def product_monthly_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by product and month, with revenue rank and the previous and next month's revenue."""
    return analysis.monthly_trend(read_dated_lines(Store(spark, data_dir, store_dir)))


def product_abc_classes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    store = Store(spark, data_dir, store_dir)
    return analysis.classify_abc(
        store.read(PRODUCTS), store.read(ORDER_DETAILS), a_share, b_share
    )


def sales_cube(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by year, category and shipping country, with all subtotals and exact order counts.

    ``level`` is the grouping ID bitmask: 4 if the year is rolled up, 2 for the category and 1 for the country.
    """
    store = Store(spark, data_dir, store_dir)
    return analysis.sales_cube(
        store.read(ORDER_HEADERS), store.read(ORDER_DETAILS), read_product_names(store)
    )


def net_order_value(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue net of cancelled orders and discounts, and the average net order value."""
    store = Store(spark, data_dir, store_dir)
    return analysis.net_revenue(store.read(ORDER_HEADERS), store.read(ORDER_DETAILS))


def revenue_running_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Build a gap-filled daily series per category with rolling, year-to-date and prior-year revenue."""
    store = Store(spark, data_dir, store_dir)
    dated_lines = read_dated_lines(
        store,
        start=as_date(start) - analysis.LOOKBACK_PERIOD,
        end=as_date(end) + timedelta(days=1),
    )
    return analysis.running_revenue(
        dated_lines,
        read_product_names(store),
        store.read(PRODUCT_CATEGORIES),
        start,
        end,
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each supplier's product count, revenue, returns, low-stock product count and best-selling product."""
    store = Store(spark, data_dir, store_dir)
    return stock_reports.supplier_scorecard(
        *map(store.read, (SUPPLIERS, PRODUCTS, ORDER_DETAILS, INVENTORY))
    )


def shipping_punctuality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: DateTimeLike | None = None,
) -> DataFrame:
    """Report late and overdue order counts and the median days to ship, by month and country."""
    return analysis.shipping_punctuality(
        Store(spark, data_dir, store_dir).read(ORDER_HEADERS), today or date.today()
    )


def approx_period_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct customers and distinct products sold in each period."""
    return sketches.estimate_period_reach(
        read_dated_lines(Store(spark, data_dir, store_dir), "customer_id")
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value for every month."""
    return sketches.estimate_order_value_quantiles(
        read_valued_orders(Store(spark, data_dir, store_dir))
    )


def approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = 0.005,
) -> DataFrame:
    """Find product names that appear on at least ``share`` of a month's order lines, with approximate counts."""
    store = Store(spark, data_dir, store_dir)
    return sketches.find_frequent_products(
        read_dated_lines(store), store.read(PRODUCTS), share
    )


def _read_lines_between(
    store: Store, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    return read_dated_lines(store, start=start, end=end, end_included=True)
