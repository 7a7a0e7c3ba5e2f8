"""Ranked and comparative sales reports."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.money import (
    to_money_total,
    line_amount,
    rounded_mean,
    coalesce_zero,
)
from stockwright.functions.periods import (
    MONTHLY,
    DateTimeLike,
    as_date,
    truncate_to_day,
    explode_days,
    period_start,
    in_time_range,
)
from stockwright.functions.text import is_cancelled
from stockwright.operators.groups import repartition_by_key, with_lookup_hint
from stockwright.operators.ordering import (
    Slices,
    lead_value,
    lag_value,
    rank,
    running_count,
    running_sum,
    with_window_measures,
)
from stockwright.operators.sales import filter_categorised, product_sales
from stockwright.schema import EXACT_TOTAL_TYPE, QUANTITY_TOTAL_TYPE
from stockwright.staging import estimate_row_count, staged

CHRONOLOGICAL_ORDER = ["order_date", "product_name", "category_name"]

# History needed before the first reported day to compute the running revenue windows.
LOOKBACK_PERIOD = timedelta(days=365)


def aggregate_sales_by_timestamp(
    dated_lines: DataFrame, product_names: DataFrame
) -> DataFrame:
    """Aggregate order lines that have a category by order timestamp, product name and category name."""
    enriched_lines = dated_lines.join(
        with_lookup_hint(filter_categorised(product_names)), "product_id"
    )
    return (
        repartition_by_key(enriched_lines, CHRONOLOGICAL_ORDER)
        .groupBy(*CHRONOLOGICAL_ORDER)
        .agg(*_sales_aggregates())
    )


def rank_sales(dated_lines: DataFrame, product_names: DataFrame) -> DataFrame:
    """Rank the rows of ``aggregate_sales_by_timestamp`` by descending revenue.

    The previous and next revenue come from the chronologically adjacent rows, regardless of product.
    Rows with the same timestamp are ordered by product name and category name.
    """
    sales = staged(aggregate_sales_by_timestamp(dated_lines, product_names))
    revenue = F.col("total_revenue")
    lag_lead_columns = {
        "prev_period_revenue": lag_value(revenue),
        "next_period_revenue": lead_value(revenue),
    }
    time_slices, revenue_slices = Slices.of(sales, [], CHRONOLOGICAL_ORDER, [-revenue])
    with_lag_lead = with_window_measures(
        sales, [], CHRONOLOGICAL_ORDER, slices=time_slices, **lag_lead_columns
    )
    ranked = rank(
        sales, [], -revenue, "revenue_rank", onto=with_lag_lead, slices=revenue_slices
    )
    return ranked.select(*sales.columns, "revenue_rank", *lag_lead_columns).drop(
        "order_date"
    )


def monthly_trend(dated_lines: DataFrame) -> DataFrame:
    """Return monthly sales per product, with its rank in the month and its revenue in the adjacent calendar months."""
    group_keys = ["product_id", "month_start"]
    lines = dated_lines.withColumn("month_start", period_start(MONTHLY, "order_date"))
    monthly_sales = staged(
        repartition_by_key(lines, group_keys)
        .groupBy(*group_keys)
        .agg(*_sales_aggregates())
    )
    product_window = Window.partitionBy("product_id").orderBy("month_start")

    def revenue_at_offset(offset: int) -> Column:
        is_adjacent = F.lead("month_start", offset).over(
            product_window
        ) == F.add_months("month_start", offset)
        return F.when(is_adjacent, F.lead("total_revenue", offset).over(product_window))

    lag_lead_columns = {
        "prev_month_revenue": revenue_at_offset(-1),
        "next_month_revenue": revenue_at_offset(1),
    }
    ranked = rank(
        monthly_sales, ["month_start"], -F.col("total_revenue"), "revenue_rank"
    )
    return repartition_by_key(
        ranked, ["product_id"], estimate_row_count(monthly_sales)
    ).withColumns(lag_lead_columns)


def classify_abc(
    products: DataFrame, lines: DataFrame, a_share: Decimal, b_share: Decimal
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    product_sales = lines.groupBy("product_id").agg(
        F.sum(line_amount()).alias("revenue")
    )
    revenues = staged(
        products.join(product_sales, "product_id", "left").select(
            "product_id",
            coalesce_zero("revenue").cast(EXACT_TOTAL_TYPE).alias("revenue"),
        )
    )
    clipped_revenue = F.greatest("revenue", F.lit(0))
    total = F.lit(revenues.agg(coalesce_zero(F.sum(clipped_revenue))).first()[0])
    preceding_revenue = F.col("cumulative_revenue") - clipped_revenue
    ranked = with_window_measures(
        revenues,
        [],
        [-F.col("revenue"), "product_id"],
        place=running_count(),
        cumulative_revenue=running_sum(clipped_revenue),
    )
    return ranked.withColumn(
        "abc_class",
        F.when(clipped_revenue == 0, "C")
        .when(preceding_revenue < total * a_share, "A")
        .when(preceding_revenue < total * b_share, "B")
        .otherwise("C"),
    )


def sales_cube(
    orders: DataFrame, lines: DataFrame, product_names: DataFrame
) -> DataFrame:
    """Return sales totals for every grouping set of year, category and shipping country.

    An order has one year and one country, so order counts are additive over both. An order can only be
    double-counted across categories; rolling those up per order first avoids a distinct count.
    """
    # Unlike grouping sets, explode preserves partitioning, so the aggregation and the orders join share one shuffle.
    order_totals = (
        repartition_by_key(
            lines.join(with_lookup_hint(product_names), "product_id", "left"),
            ["order_id"],
            2 * estimate_row_count(lines),
        )
        .withColumn("all_categories", F.explode(F.lit([0, 1])))
        .withColumn(
            "category_name",
            F.when(F.col("all_categories") == 0, F.col("category_name")),
        )
        .groupBy("order_id", "all_categories", "category_name")
        .agg(F.sum("quantity").alias("quantity"), F.sum(line_amount()).alias("revenue"))
    )
    dated_orders = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("sales_year"), "ship_country"
    )
    category_keys = ["all_categories", "category_name"]
    base_totals = (
        order_totals.join(dated_orders, "order_id")
        .groupBy(*category_keys, "sales_year", "ship_country")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )
    grouping_sets = [
        [*category_keys, *dimensions]
        for dimensions in (
            ["sales_year", "ship_country"],
            ["sales_year"],
            ["ship_country"],
            [],
        )
    ]
    level = (
        F.grouping("sales_year") * 4
        + F.col("all_categories") * 2
        + F.grouping("ship_country")
    )
    return (
        base_totals.groupingSets(
            grouping_sets, *category_keys, "sales_year", "ship_country"
        )
        .agg(
            level.alias("level"),
            F.sum("orders").alias("order_count"),
            F.sum("quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
            to_money_total(F.sum("revenue")).alias("total_revenue"),
        )
        .select(
            "level",
            "sales_year",
            "category_name",
            "ship_country",
            "order_count",
            "total_quantity",
            "total_revenue",
        )
    )


def net_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the monthly gross-to-net revenue breakdown and the average net order value."""
    # Discount amounts have scale 7. Keeping precision below 38 lets these sums be subtracted without rounding.
    exact_type = "decimal(34,7)"
    order_totals = lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("amount"),
        F.sum(line_amount() * F.col("discount")).alias("discount"),
    )
    cancelled = is_cancelled("status")
    monthly_totals = (
        orders.filter(F.col("order_date").isNotNull())
        .select(
            "order_id",
            period_start(MONTHLY, "order_date").alias("month_start"),
            cancelled.alias("void"),
        )
        .join(order_totals, "order_id")
        .groupBy("month_start")
        .agg(
            F.sum("amount").cast(exact_type).alias("gross"),
            coalesce_zero(F.sum(F.when(F.col("void"), F.col("amount"))))
            .cast(exact_type)
            .alias("cancelled"),
            coalesce_zero(F.sum(F.when(~F.col("void"), F.col("discount"))))
            .cast(exact_type)
            .alias("discount"),
            F.count_if(~F.col("void")).alias("net_orders"),
        )
    )
    net = F.col("gross") - F.col("cancelled") - F.col("discount")
    return monthly_totals.select(
        "month_start",
        to_money_total(F.col("gross")).alias("gross_revenue"),
        to_money_total(F.col("cancelled")).alias("cancelled_revenue"),
        to_money_total(F.col("discount")).alias("discount_amount"),
        to_money_total(net).alias("net_revenue"),
        "net_orders",
        rounded_mean(net, F.col("net_orders")).alias("avg_net_order"),
    )


def running_revenue(
    dated_lines: DataFrame,
    product_names: DataFrame,
    categories: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Return a gap-filled daily series per category, with trailing, year-to-date and prior-year revenue.

    The windows run over one row per day, so partition size is bounded by the date range.
    """
    lookback_start = as_date(start) - LOOKBACK_PERIOD
    daily_sales = (
        product_sales(
            dated_lines.filter(
                in_time_range(
                    "order_date", lookback_start, as_date(end) + timedelta(days=1)
                )
            )
        )
        .join(product_names, "product_id")
        .groupBy("category_id", "sales_day")
        .agg(F.sum("revenue").alias("sold"))
    )
    date_spine = categories.select(
        "category_id", explode_days(lookback_start, end).alias("sales_day")
    )
    category_window = Window.partitionBy("category_id").orderBy("sales_day")
    ytd_window = Window.partitionBy("category_id", F.year("sales_day")).orderBy(
        "sales_day"
    )
    measures = {
        "revenue": F.col("sold"),
        "revenue_7d": F.sum("sold").over(category_window.rowsBetween(-6, 0)),
        "revenue_28d": F.sum("sold").over(category_window.rowsBetween(-27, 0)),
        "revenue_ytd": F.sum("sold").over(ytd_window),
        # Lag by 364 days (52 weeks) to compare the same weekday.
        "revenue_year_before": F.lag("sold", 364).over(category_window),
    }
    return (
        date_spine.join(daily_sales, ["category_id", "sales_day"], "left")
        .select(
            "category_id",
            "sales_day",
            *(
                to_money_total(coalesce_zero(measure)).alias(name)
                for name, measure in measures.items()
            ),
        )
        .filter(F.col("sales_day") >= as_date(start))
    )


def shipping_punctuality(orders: DataFrame, today: DateTimeLike) -> DataFrame:
    """Return late and overdue order counts and the median days to ship, per month and country.

    Orders are pre-aggregated by days to ship, so the exact median is computed from that histogram alone.
    """
    shipped_day = truncate_to_day("shipped_date")
    required_day = truncate_to_day("required_date")
    histogram = (
        orders.filter(F.col("order_date").isNotNull() & ~is_cancelled("status"))
        .groupBy(
            period_start(MONTHLY, "order_date").alias("month_start"),
            "ship_country",
            F.datediff(shipped_day, truncate_to_day("order_date")).alias("days"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count(shipped_day).alias("shipped"),
            F.count_if(shipped_day > required_day).alias("late"),
            F.count_if(shipped_day.isNull() & (required_day < as_date(today))).alias(
                "overdue"
            ),
        )
    )
    return histogram.groupBy("month_start", "ship_country").agg(
        *(
            F.sum(name).alias(name)
            for name in ("order_count", "shipped", "late", "overdue")
        ),
        F.percentile(
            F.when(F.col("days") >= 0, F.col("days")), 0.5, F.col("order_count")
        ).alias("median_days"),
    )


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount").cast(EXACT_TOTAL_TYPE).alias("total_revenue"),
        (F.sum("unit_price") / F.count("*")).cast("decimal(14,6)").alias("avg_price"),
    ]
