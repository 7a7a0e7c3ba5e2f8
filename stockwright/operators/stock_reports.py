"""Inventory reports. Order lines and inventory rows are aggregated per product before any join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.money import to_money_total, line_amount, coalesce_zero
from stockwright.functions.periods import DateTimeLike, as_date, in_time_range
from stockwright.operators.groups import argmax
from stockwright.schema import QUANTITY_TOTAL_TYPE

DEMAND_DAYS = 90
COVER_DAYS = 30


def reconcile_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare each product's catalogue stock count with its total inventory across warehouses."""
    inventory_totals = inventory.groupBy("product_id").agg(
        F.count("*").alias("stock_rows"),
        F.count("quantity").alias("known_rows"),
        F.sum("quantity").cast(QUANTITY_TOTAL_TYPE).alias("warehouse_stock"),
    )
    catalogue_stock = products.selectExpr(
        "product_id", "units_in_stock AS catalogue_stock", "true AS listed"
    )
    difference = (F.col("warehouse_stock") - F.col("catalogue_stock")).cast(
        QUANTITY_TOTAL_TYPE
    )
    status = (
        F.when(F.col("listed").isNull(), "NO_PRODUCT")
        .when(F.col("stock_rows").isNull(), "NO_STOCK_ROW")
        .when(
            F.col("catalogue_stock").isNull()
            | (F.col("known_rows") < F.col("stock_rows")),
            "UNKNOWN",
        )
        .when(difference == 0, "MATCH")
        .otherwise("MISMATCH")
    )
    return catalogue_stock.join(inventory_totals, "product_id", "full").select(
        "product_id",
        "catalogue_stock",
        coalesce_zero("stock_rows").alias("stock_rows"),
        "warehouse_stock",
        difference.alias("difference"),
        status.alias("status"),
    )


def reorder_suggestions(
    products: DataFrame,
    inventory: DataFrame,
    dated_lines: DataFrame,
    as_of: DateTimeLike,
) -> DataFrame:
    """Return the order quantities needed to cover 30 days of recent demand on top of the reorder level."""
    recent_lines = dated_lines.filter(
        in_time_range(
            "order_date", as_date(as_of) - timedelta(days=DEMAND_DAYS), as_date(as_of)
        )
    )
    demand = recent_lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    active_products = products.filter(~F.col("discontinued").eqNullSafe(1))
    # Scale the shortfall by DEMAND_DAYS to keep it exact; dividing first would introduce rounding error.
    reorder_gap = (
        coalesce_zero("reorder_level")
        - F.col("on_hand")
        - coalesce_zero("units_on_order")
    )
    scaled_shortfall = reorder_gap * DEMAND_DAYS + F.col("demand_90d") * COVER_DAYS
    order_quantity = F.call_function(
        "div", F.ceil(scaled_shortfall) + (DEMAND_DAYS - 1), F.lit(DEMAND_DAYS)
    )
    days_of_cover = F.try_divide(
        (F.col("on_hand") * DEMAND_DAYS).cast("double"),
        F.col("demand_90d").cast("double"),
    )
    return (
        _with_stock_on_hand(active_products, inventory)
        .join(demand, "product_id", "left")
        .withColumn("demand_90d", F.greatest("sold", F.lit(0)))
        .filter(scaled_shortfall > 0)
        .select(
            "product_id",
            "supplier_id",
            "on_hand",
            "demand_90d",
            order_quantity.alias("order_quantity"),
            days_of_cover.alias("days_of_cover"),
        )
    )


def compute_stock_valuation(
    inventory: DataFrame, products: DataFrame, recent_lines: DataFrame
) -> DataFrame:
    """Value stock at list price. Stock is idle if its product has no sales in ``recent_lines``."""
    recently_sold = (
        recent_lines.filter("quantity > 0")
        .select("product_id", F.lit(True).alias("selling"))
        .distinct()
    )
    product_prices = products.select("product_id", "category_id", "unit_price").join(
        recently_sold, "product_id", "left"
    )
    stock_value = F.when(F.col("quantity") > 0, line_amount())
    return (
        inventory.join(product_prices, "product_id")
        .groupBy("warehouse_id", "category_id")
        .agg(
            F.count("*").alias("stock_rows"),
            F.count_if(F.col("quantity") < 0).alias("negative_rows"),
            F.count_if(F.col("quantity").isNull()).alias("unknown_rows"),
            to_money_total(coalesce_zero(F.sum(stock_value))).alias("stock_value"),
            to_money_total(
                coalesce_zero(F.sum(F.when(F.col("selling").isNull(), stock_value)))
            ).alias("idle_value"),
        )
    )


def supplier_scorecard(
    suppliers: DataFrame, products: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each supplier's product counts, revenue, returns, low-stock count and best-selling product."""
    product_sales = lines.groupBy("product_id").agg(
        F.sum(line_amount()).alias("amount"),
        F.sum("quantity").alias("sold"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))).alias("returned"),
    )
    supplier_metrics = (
        _with_stock_on_hand(products, inventory)
        .join(product_sales, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("product_count"),
            F.count("sold").alias("sold_products"),
            to_money_total(F.sum("amount")).alias("revenue"),
            F.sum("returned").cast(QUANTITY_TOTAL_TYPE).alias("returned_quantity"),
            F.count_if(F.col("on_hand") <= F.col("reorder_level")).alias(
                "low_stock_products"
            ),
            argmax("product_id", "sold", where=F.col("sold").isNotNull()).alias(
                "top_product_id"
            ),
        )
    )
    metric_columns = (
        "product_count",
        "sold_products",
        "revenue",
        "returned_quantity",
        "low_stock_products",
    )
    return suppliers.join(supplier_metrics, "supplier_id", "left").select(
        "supplier_id",
        *(coalesce_zero(name).alias(name) for name in metric_columns),
        "top_product_id"
    )


def _with_stock_on_hand(products: DataFrame, inventory: DataFrame) -> DataFrame:
    inventory_totals = inventory.groupBy("product_id").agg(
        F.sum("quantity").alias("on_hand")
    )
    return products.join(inventory_totals, "product_id", "left").withColumn(
        "on_hand", coalesce_zero("on_hand").cast(QUANTITY_TOTAL_TYPE)
    )
