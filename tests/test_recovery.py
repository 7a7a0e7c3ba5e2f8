"""Tests for restore, retry and merge jobs. The corrupt row images and payloads are synthetic."""

import pytest

from stockwright.plans import catalogue, inventory, recovery
from stockwright.plans.loader import LOADED_RECORDS, REJECTED_RECORDS
from stockwright.schema import (
    DELETED_RECORDS_ARCHIVE,
    INVENTORY,
    OPERATION_LOGS,
    ORDER_DETAILS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    QUARANTINED_RECORDS,
)
from stockwright.sources.store import Store
from tests import row_by_row
from tests.shop import SHOP_TABLES
from tests.support import (
    assert_same_rows,
    change,
    files,
    read_export,
    request,
    collect_rows,
    table,
)


@pytest.mark.parametrize(
    "job, model",
    [
        (recovery.restore_products, row_by_row.restore),
        (recovery.retry_quarantine, row_by_row.retry_quarantine),
    ],
)
def test_sample_data_matches_row_by_row_reference(spark, data_root, job, model):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(collect_rows(job(spark, data_dir)), model(read_export(data_dir)))


def test_deleted_product_is_restored_once_from_latest_row_image(
    spark, export, store_dir
):
    archived_records = table(
        "archive_id table_name record_id record_data deletion_date",
        (2, "products", 7, '{"product_name": "Old", "unit_price": 1}', None),
        (1, "products", 7, '{"product_name": "Cut', "2024-01-01"),
        (3, "PRODUCTS", 8, '{"product_name": "Other", "unit_price": 1}', None),
        (4, "products", 9, '{"product_name": " Saw", "unit_price": " -1.005"}', None),
    )
    restore_requests = table(
        "request_id requested_at product_id",
        *((n, "2025-02-01", key) for n, key in enumerate([5, 5, 7, 8, 9, None]))
    )
    product_requests = [
        request(
            4, "ADD", product_name="New", category_id=1, supplier_id=1, unit_price=1
        ),
        request(0, "DELETE", product_id=5),
    ]
    job_args = (
        spark,
        export(
            **SHOP_TABLES,
            archived_records=archived_records,
            restore_requests=restore_requests * 2,
            product_requests=product_requests
        ),
        store_dir,
    )
    catalogue.delete_products(*job_args)
    for _ in ("first run", "rerun"):
        assert collect_rows(
            recovery.restore_products(*job_args).drop("archive_id")
        ) == [
            (0, 5, "OK", "Unsold", 3, None),
            (1, 5, "EXISTS", None, None, None),
            (2, 7, "BAD_IMAGE", None, None, None),
            (3, 8, "NOT_ARCHIVED", None, None, None),
            (4, 9, "OK", " Saw", row_by_row.parse_money("-1.01"), 0),
            (5, None, "NOT_ARCHIVED", None, None, None),
        ]
    catalogue.add_products(*job_args)
    store = Store(*job_args)
    product_rows = collect_rows(
        store.read(PRODUCTS).filter("product_id > 4"),
        "product_id",
        "category_id",
        "reorder_level",
    )
    assert product_rows == [(5, None, 0), (9, None, 0), (11, 1, 0)]
    log_rows = collect_rows(store.read(OPERATION_LOGS), "operation_type", "record_id")
    assert log_rows == [("DELETE", 5), ("INSERT", 5), ("INSERT", 9), ("INSERT", 11)]


def test_quarantined_rows_load_once_parent_rows_exist(spark, export, store_dir):
    quarantined_records = table(
        "quarantine_id quarantined_at target_table product_id product_name category_id unit_price warehouse_id",
        (1, "2024-01-01", "inventory", 20, None, None, None, 3),
        (2, "2024-01-02", "products", 20, "Saw", 3, 1, None),
        (3, "2024-01-02", "products", None, "Axe", 1, 1, None),
        (4, "2024-01-02", "customers", 30, None, None, None, None),
    )
    new_warehouses = table("warehouse_id warehouse_name", (1, "Renamed"), (3, "New"))
    job_args = (
        spark,
        export(
            **SHOP_TABLES,
            quarantined_records=quarantined_records,
            new_warehouses=new_warehouses
        ),
        store_dir,
    )

    def run_retry():
        return collect_rows(
            recovery.retry_quarantine(*job_args),
            "quarantine_id",
            "outcome",
            "product_id",
        )

    assert run_retry() == [
        (1, "NO_PRODUCT", 20),
        (2, "NO_CATEGORY", 20),
        (3, "LOADED", 31),
    ]
    remaining_rows = collect_rows(
        Store(*job_args).read(QUARANTINED_RECORDS), "quarantine_id", "reason"
    )
    assert remaining_rows == [(1, "NO_PRODUCT"), (2, "NO_CATEGORY"), (4, None)]
    Store(*job_args).append(
        PRODUCT_CATEGORIES,
        spark.sql("SELECT 3 AS category_id, 'Late' AS category_name"),
    )
    assert run_retry() == [(1, "LOADED", 20), (2, "LOADED", 20)]
    assert collect_rows(
        Store(*job_args).read(INVENTORY), "warehouse_id", "product_id", "quantity"
    ) == [(1, 1, 8), (3, 20, None)]
    assert Store(*job_args).read(PRODUCTS).count() == 7


def test_duplicate_products_merge_unless_they_share_an_order(spark, export, store_dir):
    data_dir = export(
        products=table(
            "product_id product_name unit_price",
            (1, "Saw", 1),
            (2, " SAW", 2),
            (3, "saw", 3),
            (4, "saw ", 4),
            (5, "Axe", 5),
        ),
        order_details=table(
            "order_id product_id unit_price quantity",
            (1, 1, 1, 1),
            (2, 1, 1, 1),
            (2, 2, 2, 1),
            (3, 3, 3, -1),
            (3, 5, 5, 1),
        ),
        inventory=table(
            "warehouse_id product_id quantity",
            (1, 1, 5),
            (1, 3, -2),
            (1, 2, 7),
            (2, 3, 4),
            (2, 4, None),
            (3, 4, 1),
        ),
    )
    expected = [
        (1, 1, "SURVIVOR", 3, 3, 4),
        (2, 1, "CONFLICT", 1, 1, 7),
        (3, 1, "MERGED", 0, 0, 0),
        (4, 1, "MERGED", 0, 0, 0),
    ]
    assert (
        collect_rows(catalogue.merge_duplicate_products(spark, data_dir, store_dir))
        == expected
    )
    assert (
        collect_rows(catalogue.merge_duplicate_products(spark, data_dir, store_dir))
        == expected[:2]
    )
    store = Store(spark, data_dir, store_dir)
    assert collect_rows(store.read(INVENTORY), *INVENTORY.columns[:3]) == [
        (1, 1, 3),
        (1, 2, 7),
        (2, 1, None),
        (3, 1, 1),
    ]
    assert collect_rows(
        store.read(ORDER_DETAILS).filter("order_id = 3"), "product_id", "unit_price"
    ) == [(1, 3), (5, 5)]
    for audit_table in (DELETED_RECORDS_ARCHIVE, OPERATION_LOGS):
        assert collect_rows(store.read(audit_table), "record_id") == [(3,), (4,)]
