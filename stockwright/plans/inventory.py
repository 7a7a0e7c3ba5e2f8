"""Jobs that book order lines against stock, raise low-stock alerts and report on inventory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import coalesce_zero
from stockwright.functions.periods import DateTimeLike
from stockwright.operators import audit, stock, stock_reports
from stockwright.operators.changes import LINE
from stockwright.operators.groups import union_by_name
from stockwright.plans.common import (
    log_events,
    quarantine_rejected_rows,
    read_dated_lines,
)
from stockwright.schema import (
    DATE_TYPE,
    ID_TYPE,
    INVENTORY,
    TIMESTAMP_TYPE,
    ORDER_CHANGES,
    ORDER_DETAILS,
    PRODUCTS,
    QUANTITY_TYPE,
    QUANTITY_TOTAL_TYPE,
    WAREHOUSES,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import materialize

# Quarantine check name and rejection reason for order lines that cannot be booked.
STOCK_CHECK = "stock"
NO_WAREHOUSE = "warehouse_id:unknown"

# Tracks processed order line changes to keep booking idempotent. Rejected changes have a null
# warehouse_id. If no warehouse exists, nothing is recorded and movements remain pending.
STOCK_BOOKINGS = Table(
    "stock_bookings",
    make_fields(change_id=ID_TYPE, warehouse_id=ID_TYPE, product_id=ID_TYPE),
    key=("change_id",),
)

STOCK_ALERTS = Table(
    "stock_alerts",
    make_fields(
        change_id=ID_TYPE,
        product_id=ID_TYPE,
        warehouse_id=ID_TYPE,
        changed_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
        stock_after=QUANTITY_TOTAL_TYPE,
        reorder_level=QUANTITY_TYPE,
    ),
    key=("change_id",),
)

DAILY_STOCK_LEVELS = Table(
    "daily_stock_levels",
    make_fields(
        product_id=ID_TYPE,
        stock_day=DATE_TYPE,
        moved=QUANTITY_TOTAL_TYPE,
        closing_stock=QUANTITY_TOTAL_TYPE,
        low="boolean",
    ),
    key=("product_id", "stock_day"),
)


def apply_inventory(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Subtract inserted and updated order lines from a warehouse's stock, creating missing inventory rows.

    The job is idempotent: each change is booked once, and any low-stock alert is raised in the same step.
    Returns the inventory with each row's booking count and a ``created`` flag for new rows.
    """
    store = Store(spark, data_dir, store_dir)
    existing_keys = store.read(INVENTORY).select(
        *INVENTORY.key, F.lit(False).alias("created")
    )
    book_stock_movements(store, store.read(ORDER_CHANGES), warehouse_id)
    return (
        read_booked_inventory(store)
        .join(existing_keys, list(INVENTORY.key), "left")
        .fillna({"created": True})
    )


def low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Raise and log an alert for every unbooked movement that leaves stock at or below the reorder level.

    Does not update the inventory; ``apply_inventory`` does that. Returns all alerts raised so far, by any job.
    """
    store = Store(spark, data_dir, store_dir)
    warehouse_id = _resolve_warehouse_id(store, warehouse_id)
    if warehouse_id is not None:
        movements = read_unbooked_movements(store)
        stock_levels = stock.compute_running_stock(
            movements, store.read(INVENTORY), store.read(PRODUCTS), warehouse_id
        )
        _record_alerts(store, materialize(stock_levels.filter("alert")))
    return store.read(STOCK_ALERTS).drop("received_at")


def daily_stock_levels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Store each moved product's closing stock for every day, counting on from the exported stock."""
    store = Store(spark, data_dir, store_dir)
    products = store.read(PRODUCTS)
    movements = stock.filter_movements(
        stock.validate_line_writes(store.read(ORDER_CHANGES), products)
    )
    opening_stock = store.read_export(INVENTORY)
    store.replace(
        DAILY_STOCK_LEVELS,
        stock.compute_daily_levels(
            movements, opening_stock, products, _resolve_warehouse_id(store), start, end
        ),
    )
    return store.read(DAILY_STOCK_LEVELS)


def stock_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure the drift between booking the change feed and the actual change to the exported order lines."""
    store = Store(spark, data_dir, store_dir)
    return stock.compute_booking_drift(
        store.read(ORDER_CHANGES),
        store.read_export(ORDER_DETAILS),
        store.read(PRODUCTS),
    )


def warehouse_allocation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Allocate stock to unbooked new order lines from each warehouse in turn, and report backorders."""
    store = Store(spark, data_dir, store_dir)
    return stock.allocate_stock(
        store.unseen(STOCK_BOOKINGS, store.read(ORDER_CHANGES)), store.read(INVENTORY)
    )


def stock_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile the product catalogue's stock counts with the separately maintained warehouse inventory."""
    store = Store(spark, data_dir, store_dir)
    return stock_reports.reconcile_stock(store.read(PRODUCTS), store.read(INVENTORY))


def reorder_suggestions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: DateTimeLike | None = None,
) -> DataFrame:
    """Suggest reorder quantities to cover 30 days of demand, based on sales before ``today``."""
    store = Store(spark, data_dir, store_dir)
    products = store.read(PRODUCTS)
    inventory = store.read(INVENTORY)
    return stock_reports.reorder_suggestions(
        products, inventory, read_dated_lines(store), today or date.today()
    )


def stock_valuation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, year: int
) -> DataFrame:
    """Compute stock value by warehouse and category, and report how much of it had no sales in ``year``."""
    store = Store(spark, data_dir, store_dir)
    lines_in_year = read_dated_lines(
        store, start=f"{year}-01-01", end=f"{year + 1}-01-01"
    )
    return stock_reports.compute_stock_valuation(
        store.read(INVENTORY), store.read(PRODUCTS), lines_in_year
    )


def book_stock_movements(
    store: Store,
    feed: DataFrame,
    warehouse_id: int | None = None,
    alert_order: str = "changed_at",
) -> DataFrame:
    """Book new movements from the change feed and raise their alerts, ordered by ``alert_order``, in one step.

    Only the partitions of the affected products are read and rewritten. Returns ``(change_id, stock_after, alert)``.
    """
    warehouse_id = _resolve_warehouse_id(store, warehouse_id)
    partitions = store.partitions_of(INVENTORY, LINE.changes(feed, "INSERT", "UPDATE"))
    inventory = store.read(INVENTORY, partitions)
    products = store.read(PRODUCTS, partitions)
    line_writes = materialize(
        stock.validate_line_writes(store.unseen(STOCK_BOOKINGS, feed), products)
    )
    movements = stock.filter_movements(line_writes)
    booked_warehouse_id = F.when(F.col("reason").isNull(), F.lit(warehouse_id))
    with store.step():
        if warehouse_id is None:
            quarantine_rejected_rows(
                store,
                STOCK_CHECK,
                (ORDER_CHANGES, line_writes.fillna({"reason": NO_WAREHOUSE})),
            )
            log_events(store, audit.build_unbooked_entries(movements))
            null_exprs = (
                f"CAST(NULL AS {QUANTITY_TOTAL_TYPE}) AS stock_after",
                "boolean(NULL) AS alert",
            )
            return movements.selectExpr("change_id", *null_exprs)
        store.append(
            STOCK_BOOKINGS, line_writes.withColumn("warehouse_id", booked_warehouse_id)
        )
        quarantine_rejected_rows(store, STOCK_CHECK, (ORDER_CHANGES, line_writes))
        store.upsert(
            INVENTORY,
            stock.apply_movements(movements, inventory, warehouse_id),
            partitions,
        )
        stock_levels = materialize(
            stock.compute_running_stock(
                movements, inventory, products, warehouse_id, alert_order
            )
        )
        _record_alerts(
            store, stock_levels.filter("alert"), audit.build_movement_entries(movements)
        )
    return stock_levels.select("change_id", "stock_after", "alert")


def read_unbooked_movements(store: Store) -> DataFrame:
    unbooked_changes = store.unseen(STOCK_BOOKINGS, store.read(ORDER_CHANGES))
    return stock.filter_movements(
        stock.validate_line_writes(unbooked_changes, store.read(PRODUCTS))
    )


def read_booked_inventory(store: Store) -> DataFrame:
    """Return the inventory with the number of ``movements`` booked against each row."""
    key_columns = list(INVENTORY.key)
    booking_counts = store.read(STOCK_BOOKINGS).groupBy(*key_columns).count()
    return (
        store.read(INVENTORY)
        .join(booking_counts, key_columns, "left")
        .select(*key_columns, "quantity", coalesce_zero("count").alias("movements"))
    )


def _resolve_warehouse_id(store: Store, warehouse_id: int | None = None) -> int | None:
    warehouses = store.read(WAREHOUSES)
    if warehouse_id is None:
        return stock.get_default_warehouse_id(warehouses)
    if warehouses.filter(F.col("warehouse_id") == warehouse_id).isEmpty():
        raise ValueError(f"There is no warehouse {warehouse_id}.")
    return warehouse_id


def _record_alerts(
    store: Store, alerts: DataFrame, *extra_audit_entries: DataFrame
) -> None:
    with store.step():
        store.append(STOCK_ALERTS, store.unseen(STOCK_ALERTS, alerts))
        log_events(
            store,
            union_by_name([*extra_audit_entries, audit.build_alert_entries(alerts)]),
        )
