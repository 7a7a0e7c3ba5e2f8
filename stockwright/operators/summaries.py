"""Sales summaries by calendar period: totals and top sellers per day, month, quarter and year.

The aggregations take the per-product totals from ``sales.product_sales`` and compute any
number of periods in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.money import to_money_total, rounded_mean
from stockwright.functions.periods import (
    GRAINS,
    PERIOD_COLUMNS,
    DateTimeLike,
    explode_periods,
    timestamp_ntz_literal,
    period_end,
)
from stockwright.operators.constraints import concat_reasons
from stockwright.operators.groups import (
    join_group_values,
    argmax,
    repartition_by_key,
    repartition_for_reuse,
    union_by_name,
)
from stockwright.operators.sales import SUM_COLUMNS, filter_categorised
from stockwright.schema import QUANTITY_TOTAL_TYPE
from stockwright.staging import estimate_row_count

SUMMARY_COLUMNS = [
    *PERIOD_COLUMNS,
    "period_end",
    "total_quantity",
    "total_revenue",
    "avg_order_value",
    "top_selling_product",
    "top_selling_category",
]

# The top-seller aggregation sorts by period. The date goes first because it is more selective than the period type.
_DATE_FIRST_PERIOD_KEY = ["period_start", "period_type"]
_SAME_NAME_PRODUCTS_PER_BLOCK = 256


def summarise(
    sales: DataFrame,
    names: DataFrame,
    grains: Sequence[str] = GRAINS,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Return a summary for each period of ``grains``, optionally restricted to ``periods``.

    Totals include all order lines, but periods with no categorised line are omitted. Top sellers are
    ranked by total quantity per name, so products that share a name count as one.
    """
    by_product = _repartition_by_product(sales, names, grains)
    top_product = argmax(
        "product_name", "quantity", where=F.col("product_name").isNotNull()
    )
    top_category = argmax(
        "category_name", "quantity", where=F.col("category_name").isNotNull()
    )
    top_products = (
        _aggregate_by_name(by_product, names, grains, periods)
        .groupBy(*_DATE_FIRST_PERIOD_KEY)
        .agg(top_product.alias("top_selling_product"))
    )
    # Null category names are kept, so the category totals include every line in the period.
    return (
        _aggregate_by_category(by_product, names, grains, periods)
        .groupBy(*_DATE_FIRST_PERIOD_KEY)
        .agg(*_sum_expressions(), top_category.alias("top_selling_category"))
        .filter(F.col("top_selling_category").isNotNull())
        .join(top_products, _DATE_FIRST_PERIOD_KEY, "left")
        .withColumns(_rounded_totals())
        .select(*SUMMARY_COLUMNS)
    )


def summarise_categories(
    sales: DataFrame,
    names: DataFrame,
    grains: Sequence[str] = GRAINS,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Return a summary per category and period, including the category's top-selling product."""
    names = filter_categorised(names)
    group_keys = [*_DATE_FIRST_PERIOD_KEY, "category_id"]
    by_product = _repartition_by_product(sales, names, grains)
    top_products = (
        _aggregate_by_name(by_product, names, grains, periods, "category_id")
        .groupBy(*group_keys)
        .agg(argmax("product_name", "quantity").alias("top_selling_product"))
    )
    return (
        _aggregate_by_category(by_product, names, grains, periods, "category_id")
        .join(top_products, group_keys)
        .withColumns(_rounded_totals())
        .select("category_id", *SUMMARY_COLUMNS[:-1])
    )


def period_totals(dated_lines: DataFrame) -> DataFrame:
    """Return totals for every period with at least one dated order line, regardless of product."""
    lines = dated_lines.select(
        "order_date",
        F.lit(1).alias("line_count"),
        "quantity",
        F.col("amount").alias("revenue"),
    )
    daily_totals = lines.groupBy(
        F.col("order_date").cast("date").alias("sales_day")
    ).agg(*_sum_expressions())
    return (
        _explode_periods(daily_totals, GRAINS)
        .groupBy(*PERIOD_COLUMNS)
        .agg(*_sum_expressions())
        .withColumns(_rounded_totals())
        .select(
            *PERIOD_COLUMNS,
            "period_end",
            "line_count",
            "total_quantity",
            "total_revenue",
            "avg_order_value",
        )
    )


def rank_top_sellers(sales: DataFrame, names: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` best-selling product names and category names for each period.

    Spark applies the limit both before and after the shuffle, so no task sorts an entire period.
    """
    by_product = _repartition_by_product(sales, names, GRAINS)
    seller_totals = (
        aggregate_fn(by_product, names, GRAINS).selectExpr(
            *PERIOD_COLUMNS,
            f"'{kind}' AS kind",
            f"{kind}_name AS seller_name",
            "quantity",
        )
        for kind, aggregate_fn in (
            ("product", _aggregate_by_name),
            ("category", _aggregate_by_category),
        )
    )
    rank_window = Window.partitionBy(*PERIOD_COLUMNS, "kind").orderBy(
        F.desc("quantity"), "seller_name"
    )
    return (
        union_by_name(seller_totals)
        .filter(F.col("seller_name").isNotNull())
        .select(
            *PERIOD_COLUMNS,
            "kind",
            F.row_number().over(rank_window).alias("place"),
            "seller_name",
            F.col("quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
        )
        .filter(F.col("place") <= top_n)
    )


def get_distinct_periods(days: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return the distinct periods that contain the ``sales_day`` values."""
    return days.select(explode_periods("sales_day", grains)).distinct()


def active_periods(
    summarised_days: DataFrame, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Return the months, quarters and years containing a summarised day that is entirely within the range."""
    in_range = (F.col("sales_day") >= timestamp_ntz_literal(start)) & (
        F.date_add("sales_day", 1) <= timestamp_ntz_literal(end)
    )
    return get_distinct_periods(summarised_days.filter(in_range), GRAINS[1:])


def is_overall() -> Column:
    """Return a predicate matching summary rows that cover all sales in their period."""
    return F.col("category_id").isNull() & F.col("product_id").isNull()


def with_period_flag(df: DataFrame, periods: DataFrame, flag_column: str) -> DataFrame:
    """Flag rows whose period is in ``periods``, which is bounded by the calendar and so safe to broadcast."""
    flags = F.broadcast(periods.select(*PERIOD_COLUMNS, F.lit(True).alias(flag_column)))
    return df.join(flags, PERIOD_COLUMNS, "left").fillna({flag_column: False})


def compare_summaries(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare stored and expected summaries by value, returning a ``finding`` for each period in either."""
    value_columns = sorted(set(SUMMARY_COLUMNS) - {*PERIOD_COLUMNS, "period_end"})
    stored, expected = (
        df.select(*PERIOD_COLUMNS, F.struct(*value_columns).alias(side))
        for side, df in (("stored", stored), ("expected", expected))
    )
    differences = concat_reasons(
        F.when(F.expr(f"NOT stored.{name} <=> expected.{name}"), name)
        for name in value_columns
    )
    finding = (
        F.when(F.col("expected").isNull(), "ORPHANED")
        .when(F.col("stored").isNull(), "MISSING")
        .when(differences.isNotNull(), "STALE")
        .otherwise("CURRENT")
    )
    return stored.join(expected, PERIOD_COLUMNS, "full").select(
        *PERIOD_COLUMNS,
        finding.alias("finding"),
        F.when(finding == "STALE", differences).otherwise("").alias("differences"),
        F.col("stored.total_revenue").alias("stored_revenue"),
        F.col("expected.total_revenue").alias("expected_revenue"),
    )


def get_chart_series(
    summaries: DataFrame,
    period_type: str | None,
    start: DateTimeLike,
    end: DateTimeLike,
    category_id: int | None = None,
) -> DataFrame:
    """Return the stored summaries entirely within the range, for one grain or all if ``period_type`` is None.

    Period ends are exclusive, so January is only included if the range extends to 1 February.
    """
    if period_type not in (None, *GRAINS):
        raise ValueError(f"The period type must be one of {', '.join(GRAINS)}.")
    predicate = (
        is_overall() if category_id is None else F.col("category_id") == category_id
    )
    if period_type is not None:
        predicate &= F.col("period_type") == period_type
    in_range = (F.col("period_start") >= timestamp_ntz_literal(start)) & (
        F.col("period_end") <= timestamp_ntz_literal(end)
    )
    return (
        summaries.filter(predicate & in_range)
        .select(*SUMMARY_COLUMNS)
        .orderBy(*PERIOD_COLUMNS)
    )


def _explode_periods(
    sales: DataFrame, grains: Sequence[str], periods: DataFrame | None = None
) -> DataFrame:
    exploded = sales.select("*", explode_periods("sales_day", grains))
    return (
        exploded
        if periods is None
        else exploded.join(F.broadcast(periods), PERIOD_COLUMNS, "left_semi")
    )


def _repartition_by_product(
    sales: DataFrame, names: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Shuffle sales by product once, before exploding them per grain and joining the names."""
    return repartition_for_reuse(
        sales,
        ["product_id"],
        estimate_row_count(sales) * len(grains) + estimate_row_count(names),
    )


def _aggregate_by_category(
    by_product: DataFrame,
    names: DataFrame,
    grains: Sequence[str],
    periods: DataFrame | None = None,
    category: str = "category_name",
) -> DataFrame:
    """Aggregate sales by category and period. A task holds one row per category and day, regardless of product count."""
    daily_totals = (
        _with_names(by_product, names)
        .groupBy("sales_day", category)
        .agg(*_sum_expressions())
    )
    return (
        _explode_periods(daily_totals, grains, periods)
        .groupBy(*_DATE_FIRST_PERIOD_KEY, category)
        .agg(*_sum_expressions())
    )


def _aggregate_by_name(
    by_product: DataFrame,
    names: DataFrame,
    grains: Sequence[str],
    periods: DataFrame | None = None,
    *within: str,
) -> DataFrame:
    """Sum quantity by product name, period and the ``within`` columns of ``names``.

    Uniquely named products are aggregated in their existing partition. Only the rest, flagged ``pooled``, are reshuffled.
    """
    group_keys = ["product_name", *within]
    name_counts = (
        repartition_by_key(names, ["product_name"])
        .groupBy("product_name")
        .agg(F.count("*").alias("namesakes"))
    )
    flagged_names = join_group_values(
        names, name_counts.filter("namesakes > 1"), ["product_name"], "left"
    ).select(
        "product_id",
        *group_keys,
        "namesakes",
        F.expr("namesakes IS NOT NULL OR product_name IS NULL").alias("pooled"),
    )
    product_totals = _sum_quantities(
        _explode_periods(by_product, grains, periods), "product_id", *PERIOD_COLUMNS
    )
    # Both filters keep unmatched products, which have no name. Spark would push a filter that drops them below the
    # shuffle by product, preventing exchange reuse.
    unique_name_totals = _with_names(product_totals, flagged_names).filter(
        "pooled IS NOT TRUE"
    )
    shared_name_sales = _with_names(by_product, flagged_names).filter(
        "pooled IS NOT FALSE"
    )
    estimated_rows = estimate_row_count(by_product)
    by_name = repartition_by_key(
        _preaggregate_daily_sales(shared_name_sales, group_keys, estimated_rows),
        group_keys,
        estimated_rows * len(grains),
    )
    shared_name_totals = _sum_quantities(
        _explode_periods(by_name, grains, periods), *group_keys, *PERIOD_COLUMNS
    )
    return shared_name_totals.unionByName(
        unique_name_totals.select(*shared_name_totals.columns)
    )


def _preaggregate_daily_sales(
    shared_name_sales: DataFrame, group_keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Pre-aggregate daily sales by ``group_keys`` in salted blocks to avoid skew on common product names.

    Each product's daily sales are collected into an array, so its name is shuffled once rather than once per day.
    """
    salt = F.pmod(
        F.xxhash64("product_id"),
        F.ceil(F.col("namesakes") / _SAME_NAME_PRODUCTS_PER_BLOCK),
    ).alias("block")
    daily_sales = F.collect_list(
        F.when(F.col("pooled"), F.struct("sales_day", "quantity"))
    ).alias("days")
    salted = repartition_by_key(
        shared_name_sales.groupBy("product_id", *group_keys, salt).agg(daily_sales),
        [*group_keys, "block"],
        estimated_rows,
    )
    return _sum_quantities(
        salted.select(*group_keys, "block", F.inline("days")),
        *group_keys,
        "block",
        "sales_day",
    )


def _sum_quantities(sales: DataFrame, *group_keys: str) -> DataFrame:
    return sales.groupBy(*group_keys).agg(F.sum("quantity").alias("quantity"))


def _with_names(by_product: DataFrame, names: DataFrame) -> DataFrame:
    return by_product.join(names.hint("shuffle_hash"), "product_id", "left")


def _sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def _rounded_totals() -> dict[str, Column]:
    """Return the derived summary columns. Despite its name, ``avg_order_value`` is the mean per line, not per order."""
    return {
        "period_end": period_end(),
        "total_quantity": F.col("quantity").cast(QUANTITY_TOTAL_TYPE),
        "total_revenue": to_money_total(F.col("revenue")),
        "avg_order_value": rounded_mean(F.col("revenue"), F.col("line_count")),
    }
