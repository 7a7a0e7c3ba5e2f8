"""Approximate aggregations using sketches: fixed-size, mergeable summaries that avoid shuffling every value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.money import to_money_total, coalesce_zero
from stockwright.functions.periods import (
    MONTHLY,
    PERIOD_COLUMNS,
    truncate_to_day,
    explode_periods,
    period_start,
)

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
LOG_REGISTERS = 13
# A quantile's rank error is at most its group's row count divided by this value.
QUANTILE_ACCURACY = 2000


def estimate_period_reach(dated_lines: DataFrame) -> DataFrame:
    """Estimate distinct customer and product counts per period by merging daily HyperLogLog sketches."""
    daily_sketches = dated_lines.groupBy(
        truncate_to_day("order_date").alias("sales_day")
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("customers"),
        F.hll_sketch_agg("product_id", LOG_REGISTERS).alias("products"),
    )
    return (
        daily_sketches.select("*", explode_periods("sales_day"))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                coalesce_zero(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(
                    f"{name}_estimate"
                )
                for name in ("customers", "products")
            ),
        )
    )


def estimate_order_value_quantiles(orders_with_values: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        to_money_total(F.col("order_value")),
        list(percentiles.values()),
        QUANTILE_ACCURACY,
    )
    return (
        orders_with_values.filter(F.col("order_date").isNotNull())
        .groupBy(period_start(MONTHLY, "order_date").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def find_frequent_products(
    dated_lines: DataFrame, products: DataFrame, min_support: float
) -> DataFrame:
    """Find the product names that appear on at least a ``min_support`` fraction of a month's lines.

    No name below 80% of ``min_support`` is returned. A frequent-items sketch with k counters has an error
    of at most 3.5/k of the lines. The sketch is sized to keep that under 10% of ``min_support``, and the
    cutoff is set at 90%, halfway between the two limits.
    """
    num_counters = math.ceil(35 / min_support)
    heavy_hitters = F.expr(
        f"approx_top_k(product_name, {math.ceil(1.25 / min_support)}, {num_counters})"
    )
    return (
        dated_lines.join(products.select("product_id", "product_name"), "product_id")
        .groupBy(period_start(MONTHLY, "order_date").alias("month_start"))
        .agg(F.count("*").alias("month_lines"), heavy_hitters.alias("heaviest"))
        .select(
            "month_start",
            "month_lines",
            F.inline("heaviest").alias("product_name", "lines_estimate"),
        )
        .filter(F.col("lines_estimate") >= F.col("month_lines") * (0.9 * min_support))
        .select("month_start", "product_name", "month_lines", "lines_estimate")
    )
