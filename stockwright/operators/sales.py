"""Join order lines with their orders and the catalogue to build the input of every sales report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.money import line_amount
from stockwright.functions.periods import DAILY, MONTHLY, period_start
from stockwright.operators.groups import lookup_join
from stockwright.staging import estimate_row_count, get_task_count

LINE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price")
SUM_COLUMNS = ("line_count", "quantity", "revenue")


def join_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's name and category. The category columns are null if the category does not exist."""
    category_lookup = categories.select("category_id", "category_name")
    return products.join(category_lookup, "category_id", "left").select(
        "product_id",
        "product_name",
        F.when(F.col("category_name").isNotNull(), F.col("category_id")).alias(
            "category_id"
        ),
        "category_name",
    )


def filter_categorised(product_lookup: DataFrame) -> DataFrame:
    return product_lookup.filter(F.col("category_name").isNotNull())


def join_order_dates(
    orders: DataFrame, lines: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the lines whose order exists and has a date, adding the order date and line amount."""
    dated_orders = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", *order_columns
    )
    joined = lookup_join(lines.select(*LINE_COLUMNS), dated_orders, ["order_id"])
    return joined.select(
        *LINE_COLUMNS, line_amount().alias("amount"), "order_date", *order_columns
    )


def with_order_values(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders that have lines, adding ``order_value``, the sum of their line amounts."""
    return orders.join(
        lines.groupBy("order_id").agg(F.sum(line_amount()).alias("order_value")),
        "order_id",
    )


def product_sales(
    dated_lines: DataFrame, grain: str = DAILY, in_order: bool = False
) -> DataFrame:
    """Aggregate dated lines by product and period; ``sales_day`` is the period's first day.

    The sums are exact and additive, so they can be rolled up to coarser grains. A best-selling product
    is reduced to one row per period here, before it can skew a join on its id. With ``in_order``, the
    result is range-partitioned by date, so it can be written by period without another shuffle.
    """
    # Roll quarters and years up from months, so that no task receives a full year of lines for a hot product.
    sales = (
        _select_line_measures(dated_lines)
        if grain in (DAILY, MONTHLY)
        else product_sales(dated_lines, MONTHLY)
    )
    return _sum_by_period(sales, grain, in_order)


def compute_sales_delta(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the change in ``product_sales`` output when dated ``old_lines`` are replaced by ``new_lines``."""
    retractions = _select_line_measures(old_lines).withColumns(
        {name: -F.col(name) for name in SUM_COLUMNS}
    )
    return roll_up_sales(_select_line_measures(new_lines).unionByName(retractions))


def roll_up_sales(
    sales: DataFrame, grain: str = DAILY, in_order: bool = False
) -> DataFrame:
    """Sum product sales aggregates and deltas by period, dropping rows whose measures all net to zero."""
    return _sum_by_period(sales, grain, in_order).filter(
        " OR ".join(f"{name} <> 0" for name in SUM_COLUMNS)
    )


def build_sales_facts(
    orders: DataFrame, lines: DataFrame, product_lookup: DataFrame
) -> DataFrame:
    """Return one denormalized row per line whose order exists, even if the date or product is missing."""
    return (
        lines.join(orders.select("order_id", "order_date", "customer_id"), "order_id")
        .join(product_lookup, "product_id", "left")
        .select(
            "order_id",
            "product_id",
            "order_date",
            period_start(MONTHLY, "order_date").alias("order_month"),
            "customer_id",
            "product_name",
            "category_name",
            "quantity",
            "unit_price",
            line_amount().alias("amount"),
        )
    )


def _select_line_measures(dated_lines: DataFrame) -> DataFrame:
    return dated_lines.selectExpr(
        "order_date AS sales_day",
        "product_id",
        "1 AS line_count",
        "quantity",
        "amount AS revenue",
    )


def _sum_by_period(sales: DataFrame, grain: str, in_order: bool) -> DataFrame:
    group_keys = ["sales_day", "product_id"]
    period_sales = sales.withColumn("sales_day", period_start(grain, "sales_day"))
    repartition = (
        period_sales.repartitionByRange if in_order else period_sales.repartition
    )
    num_partitions = get_task_count(
        period_sales.sparkSession, estimate_row_count(period_sales)
    )
    return (
        repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
    )
