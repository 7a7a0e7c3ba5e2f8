import pytest

from stockwright.plans import catalogue, inventory
from stockwright.schema import OPERATION_LOGS, REJECTED_ROWS
from stockwright.sources.store import Store
from stockwright.streaming import tables
from tests.shop import SHOP_TABLES
from tests.support import change, request, collect_rows

CHANGES = [
    change(1, "LINE", "INSERT", 20, product_id=1, unit_price=1, quantity=2),
    change(1, "LINE", "INSERT", 20, product_id=1, unit_price=1, quantity=2),
    change(2, "LINE", "UPDATE", 20, product_id=1, unit_price=1, quantity=3),
    change(3, "LINE", "DELETE", 20, product_id=1),
    change(4, "LINE", "INSERT", 20, product_id=2, unit_price=1, quantity=3),
    change(5, "LINE", "INSERT", 21, product_id=2, unit_price=1, quantity=4),
    change(6, "LINE", "INSERT", 21, product_id=404, unit_price=1, quantity=1),
    change(7, "LINE", "INSERT", 21, product_id=3, unit_price=1),
]


def test_updates_decrement_stock_again_and_rerun_is_idempotent(
    spark, export, store_dir
):
    data_dir = export(**SHOP_TABLES, order_changes=CHANGES)
    inventory_df = inventory.apply_inventory(spark, data_dir, store_dir)
    assert collect_rows(inventory_df) == [(1, 1, 3, 2, False), (1, 2, -7, 2, True)]
    rerun_df = inventory.apply_inventory(spark, data_dir, store_dir)
    assert collect_rows(rerun_df, "quantity", "movements") == [(-7, 2), (3, 2)]

    store = Store(spark, data_dir, store_dir)
    log_rows = collect_rows(store.read(OPERATION_LOGS), "operation_type", "source_id")
    assert log_rows == [
        ("ALERT", 2),
        ("ALERT", 5),
        ("UPDATE", 1),
        ("UPDATE", 2),
        ("UPDATE", 4),
        ("UPDATE", 5),
    ]
    rejected_rows = collect_rows(store.read(REJECTED_ROWS), "row_key", "reason")
    assert rejected_rows == [("6", "product_id:unknown"), ("7", "quantity:null")]


def test_alert_is_logged_once_with_updated_stock(spark, export, store_dir):
    data_dir = export(**SHOP_TABLES, order_changes=CHANGES)
    for _ in ("first run", "rerun"):
        alerts_df = inventory.low_stock_alerts(spark, data_dir, store_dir)
        assert collect_rows(alerts_df, "change_id", "stock_after") == [(2, 3), (5, -7)]
    log_df = Store(spark, data_dir, store_dir).read(OPERATION_LOGS)
    assert collect_rows(log_df, "substring_index(additional_info, ' ', -1)") == [
        ("-7.000",),
        ("3.000",),
    ]


def test_missing_warehouse_rejects_lines_and_logs_errors(spark, export, store_dir):
    data_dir = export(**{**SHOP_TABLES, "warehouses": []}, order_changes=CHANGES)
    assert collect_rows(inventory.apply_inventory(spark, data_dir, store_dir)) == [
        (1, 1, 8, 0, False)
    ]
    store = Store(spark, data_dir, store_dir)
    assert (
        collect_rows(store.read(OPERATION_LOGS), "operation_type", "record_id")
        == [("ERROR", None)] * 4
    )
    assert store.read(REJECTED_ROWS).count() == 6


def test_warehouse_id_overrides_default_warehouse(spark, export):
    data_dir = export(**SHOP_TABLES, order_changes=CHANGES)
    inventory_df = inventory.apply_inventory(spark, data_dir, warehouse_id=2)
    assert collect_rows(inventory_df, "warehouse_id", "product_id", "quantity") == [
        (1, 1, 8),
        (2, 1, -5),
        (2, 2, -7),
    ]
    with pytest.raises(ValueError, match="no warehouse 3"):
        inventory.apply_inventory(spark, data_dir, warehouse_id=3)


@pytest.mark.parametrize(
    "first, second",
    [
        (inventory.apply_inventory, inventory.low_stock_alerts),
        (inventory.low_stock_alerts, inventory.apply_inventory),
        (tables.stream_inventory, tables.stream_low_stock_alerts),
        (tables.stream_low_stock_alerts, tables.stream_inventory),
    ],
)
def test_inventory_and_alert_jobs_apply_changes_exactly_once_in_either_order(
    spark, export, store_dir, first, second
):
    data_dir = export(**SHOP_TABLES, order_changes=CHANGES)
    first(spark, data_dir, store_dir)
    second(spark, data_dir, store_dir)
    store = Store(spark, data_dir, store_dir)
    assert collect_rows(
        store.read(inventory.STOCK_ALERTS), "change_id", "stock_after"
    ) == [(2, 3), (5, -7)]
    assert collect_rows(inventory.read_booked_inventory(store)) == [
        (1, 1, 3, 2),
        (1, 2, -7, 2),
    ]
    log_rows = collect_rows(store.read(OPERATION_LOGS), "operation_type", "source_id")
    assert log_rows == [
        ("ALERT", 2),
        ("ALERT", 5),
        ("UPDATE", 1),
        ("UPDATE", 2),
        ("UPDATE", 4),
        ("UPDATE", 5),
    ]


def test_audit_log_is_unchanged_after_jobs_apply_its_events(spark, export, store_dir):
    add_request = request(
        1, "ADD", product_name="Saw", category_id=1, supplier_id=1, unit_price=2
    )
    job_args = (
        spark,
        export(**SHOP_TABLES, order_changes=CHANGES, product_requests=[add_request]),
        store_dir,
    )
    log_before = collect_rows(catalogue.audit_log(*job_args))
    catalogue.add_products(*job_args)
    inventory.apply_inventory(*job_args)
    assert len({row[:3] for row in log_before}) == len(log_before) == 7
    assert collect_rows(catalogue.audit_log(*job_args)) == log_before
