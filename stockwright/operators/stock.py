"""Apply order lines to inventory, and derive stock levels, reorder alerts and allocations.

A movement is an inserted or updated line with a quantity, a price and an existing product. Its full
quantity is deducted from one warehouse: an update deducts again, and a delete does not restore stock.
A missing stock row starts at zero, unknown (null) stock stays null, and stock may go negative.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.money import coalesce_zero
from stockwright.functions.periods import (
    DateTimeLike,
    as_date,
    truncate_to_day,
    explode_days,
)
from stockwright.operators.changes import (
    LINE,
    get_latest_changes,
    missing_required_values,
)
from stockwright.operators.constraints import with_parent_exists
from stockwright.operators.groups import join_group_values, union_by_name
from stockwright.operators.ordering import (
    last_non_null,
    running_count,
    running_sum,
    with_window_measures,
)
from stockwright.schema import QUANTITY_TYPE, QUANTITY_TOTAL_TYPE
from stockwright.staging import staged


def validate_line_writes(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated line inserts and updates, with a reject ``reason`` that is null for valid movements."""
    writes = (
        LINE.changes(feed, "INSERT", "UPDATE")
        .select(
            "change_id",
            "changed_at",
            "received_at",
            "entity",
            "op",
            *LINE.key,
            *LINE.values,
            "user_name",
        )
        .distinct()
    )
    reason = F.coalesce(
        missing_required_values(LINE), F.when(~F.col("_found"), "product_id:unknown")
    )
    flagged = with_parent_exists(
        writes, "product_id", products.select("product_id"), "_found"
    )
    return flagged.withColumn("reason", reason).drop("_found")


def filter_movements(writes: DataFrame) -> DataFrame:
    return writes.filter(F.col("reason").isNull())


def get_default_warehouse_id(warehouses: DataFrame) -> int | None:
    """Return the smallest warehouse id, which fulfils orders when no warehouse is specified."""
    return warehouses.agg(F.min("warehouse_id")).first()[0]


def apply_movements(
    movements: DataFrame, inventory: DataFrame, warehouse_id: int
) -> DataFrame:
    """Return the inventory rows to upsert after applying the movements."""
    movement_totals = movements.groupBy("product_id").agg(
        F.sum("quantity").alias("moved"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    )
    is_new = F.col("warehouse_id").isNull()
    return movement_totals.join(
        _filter_by_warehouse(inventory, warehouse_id), "product_id", "left"
    ).select(
        F.lit(warehouse_id).cast("bigint").alias("warehouse_id"),
        "product_id",
        (F.when(is_new, 0).otherwise(F.col("quantity")) - F.col("moved"))
        .cast(QUANTITY_TOTAL_TYPE)
        .alias("quantity"),
        F.when(is_new, F.col("first_at"))
        .otherwise(F.col("created_at"))
        .alias("created_at"),
        F.greatest("updated_at", "last_at").alias("updated_at"),
    )


def aggregate_inventory(inventory: DataFrame) -> DataFrame:
    """Aggregate inventory to one row per warehouse and product. The total is null if any quantity is null."""
    return inventory.groupBy("warehouse_id", "product_id").agg(
        F.when(F.count("quantity") == F.count("*"), F.sum("quantity")).alias(
            "quantity"
        ),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )


def compute_running_stock(
    movements: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    warehouse_id: int,
    time_column: str = "changed_at",
) -> DataFrame:
    """Return each movement's ``stock_after`` balance and ``alert`` flag, applying movements in ``time_column`` order.

    An alert is raised when stock is at or below the reorder level. The movement that creates a stock row
    is an insert rather than an update, so it never raises one.
    """
    should_alert = F.expr(
        "(stock_after <= reorder_level AND (stocked OR position > 1)) IS TRUE"
    )
    running_totals = with_window_measures(
        staged(
            movements.select(
                "change_id",
                "product_id",
                "changed_at",
                "received_at",
                "user_name",
                "quantity",
            )
        ),
        ["product_id"],
        [time_column, "change_id"],
        moved=running_sum(F.col("quantity")),
        position=running_count(),
    )
    return (
        join_group_values(
            running_totals,
            _get_opening_stock(inventory, products, warehouse_id),
            ["product_id"],
        )
        .withColumn(
            "stock_after", (F.col("opening") - F.col("moved")).cast(QUANTITY_TOTAL_TYPE)
        )
        .select(
            "change_id",
            "product_id",
            F.lit(warehouse_id).cast("bigint").alias("warehouse_id"),
            "changed_at",
            "received_at",
            "user_name",
            "stock_after",
            "reorder_level",
            should_alert.alias("alert"),
        )
    )


def compute_daily_levels(
    movements: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    warehouse_id: int | None,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Return the daily closing stock from ``start`` to ``end`` for every product with movements."""
    # Earlier movements are bucketed into the day before the start, which is excluded from the result.
    day_before_start = as_date(start) - timedelta(days=1)
    daily_movements = (
        movements.groupBy(
            "product_id",
            F.greatest(truncate_to_day("changed_at"), F.lit(day_before_start)).alias(
                "day"
            ),
        )
        .agg(F.sum("quantity").alias("moved"))
        .groupBy("product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "moved"))).alias("by_day")
        )
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("stock_day")
    return (
        daily_movements.join(
            _get_opening_stock(inventory, products, warehouse_id), "product_id"
        )
        .withColumn("stock_day", explode_days(day_before_start, end))
        .withColumn(
            "moved", coalesce_zero(F.try_element_at("by_day", F.col("stock_day")))
        )
        .withColumn(
            "closing_stock",
            (F.col("opening") - F.sum("moved").over(cumulative_window)).cast(
                QUANTITY_TOTAL_TYPE
            ),
        )
        .filter(F.col("stock_day") > day_before_start)
        .selectExpr(
            "product_id",
            "stock_day",
            "moved",
            "closing_stock",
            "(closing_stock <= reorder_level) IS TRUE AS low",
        )
    )


def compute_booking_drift(
    feed: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile the quantity deducted from stock with the net change in ordered quantity, per product in the feed."""
    latest_changes = staged(
        get_latest_changes(feed, LINE).select(*LINE.key, "op", "quantity")
    )
    is_booked = F.col("op").isin("INSERT", "UPDATE") & F.col("unit_price").isNotNull()
    booked_quantities = (
        feed.filter(F.col("entity") == LINE.name)
        .select(
            "change_id",
            "product_id",
            F.when(is_booked, F.col("quantity")).alias("booked"),
        )
        .distinct()
    )
    upserts = latest_changes.filter(F.col("op") != "DELETE").selectExpr(
        "product_id", "quantity AS ordered"
    )
    retractions = lines.join(latest_changes, LINE.key, "left_semi").selectExpr(
        "product_id", "-quantity AS ordered"
    )
    return (
        booked_quantities.unionByName(
            upserts.unionByName(retractions), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(
            coalesce_zero(F.sum("booked")).alias("booked"),
            coalesce_zero(F.sum("ordered")).alias("ordered"),
        )
        .join(products, "product_id", "left_semi")
        .withColumn(
            "drift", (F.col("booked") - F.col("ordered")).cast(QUANTITY_TOTAL_TYPE)
        )
    )


def allocate_stock(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate stock to inserted lines in FIFO order, drawing from warehouses in id order.

    Running totals turn a product's demands and supplies into intervals of cumulative quantity. Each segment
    between adjacent breakpoints has one demand and at most one supply, so a single ordered sweep over the
    breakpoints finds every allocation without cross joining demands and warehouses.
    """
    demands = (
        LINE.changes(feed, "INSERT")
        .filter("product_id IS NOT NULL AND quantity > 0")
        .selectExpr(
            "product_id",
            "true AS is_demand",
            "changed_at",
            "change_id AS id",
            "quantity",
        )
        .distinct()
    )
    supplies = (
        inventory.filter("quantity > 0")
        .join(demands.select("product_id").distinct(), "product_id", "left_semi")
        .selectExpr(
            "product_id", "false AS is_demand", "warehouse_id AS id", "quantity"
        )
    )
    demand_and_supply = staged(union_by_name([demands, supplies]))
    intervals = with_window_measures(
        demand_and_supply,
        ["product_id", "is_demand"],
        ["changed_at", "id"],
        stop=running_sum(F.col("quantity")),
    )
    interval = F.struct("id", "stop")
    breakpoints = intervals.groupBy(
        "product_id", (F.col("stop") - F.col("quantity")).alias("cut")
    ).agg(
        F.max(F.when(F.col("is_demand"), interval)).alias("new_demand"),
        F.max(F.when(~F.col("is_demand"), interval)).alias("new_supply"),
    )
    forward_fills = {
        name: last_non_null(F.col(f"new_{name}")) for name in ("demand", "supply")
    }
    segments = with_window_measures(
        staged(breakpoints), ["product_id"], ["cut"], **forward_fills
    )
    allocations = segments.selectExpr(
        "demand.id AS change_id",
        "supply.id AS warehouse_id",
        "product_id",
        "least(demand.stop, coalesce(supply.stop, 0)) - cut AS quantity",
    ).filter("quantity > 0")
    # The unallocated remainder of a demand becomes a backorder, which has a null warehouse id.
    ledger_entries = allocations.selectExpr(
        "change_id",
        "product_id",
        "stack(2, warehouse_id, quantity, NULL, -quantity) AS (warehouse_id, quantity)",
    )
    requested = demand_and_supply.filter("is_demand").selectExpr(
        "id AS change_id", "product_id", "quantity"
    )
    return (
        union_by_name([ledger_entries, requested])
        .groupBy("change_id", "warehouse_id", "product_id")
        .agg(F.sum("quantity").cast(QUANTITY_TYPE).alias("quantity"))
        .filter("quantity > 0")
    )


def _filter_by_warehouse(inventory: DataFrame, warehouse_id: int | None) -> DataFrame:
    return inventory.filter(F.col("warehouse_id") == F.lit(warehouse_id))


def _get_opening_stock(
    inventory: DataFrame, products: DataFrame, warehouse_id: int | None
) -> DataFrame:
    """Return each product's ``opening`` stock, reorder level, and whether it has an inventory row (``stocked``)."""
    is_stocked = F.col("warehouse_id").isNotNull()
    return products.join(
        _filter_by_warehouse(inventory, warehouse_id), "product_id", "left"
    ).select(
        "product_id",
        "reorder_level",
        is_stocked.alias("stocked"),
        F.when(is_stocked, F.col("quantity")).otherwise(0).alias("opening"),
    )
