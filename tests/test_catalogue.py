import json
from decimal import Decimal

import pytest

from stockwright.plans import catalogue
from stockwright.plans.common_sql import movements_sql
from stockwright.plans.inventory_sql import alerts_sql
from stockwright.schema import (
    DELETED_RECORDS_ARCHIVE,
    OPERATION_LOGS,
    PRODUCT_REQUESTS,
    PRODUCTS,
)
from stockwright.sources.store import Store
from tests.row_by_row import Catalogue
from tests.shop import SHOP_TABLES
from tests.support import (
    assert_same_rows,
    run_sql,
    read_export,
    request,
    collect_rows,
    write_table,
)

LOG_COLUMNS = (
    "operation_type",
    "source_id",
    "record_id",
    "operation_date",
    "user_name",
)
NEW_SAW = {
    "product_name": "Saw",
    "category_id": 1,
    "supplier_id": 1,
    "unit_price": "9.995",
}


@pytest.fixture(scope="module")
def tables(awkward_dir):
    return read_export(awkward_dir)


def collect_archived_records(archive_df):
    return [
        json.loads(text, parse_float=Decimal)
        for _, text in collect_rows(archive_df, "record_id", "record_data")
    ]


def sort_by_product_id(products):
    return sorted(products, key=lambda product: product["product_id"])


def test_replay_of_mixed_requests_matches_sequential_execution(
    spark, awkward_dir, store_dir, tables
):
    expected = Catalogue(tables).apply("ADD", "UPDATE", "DELETE")
    for _ in ("first run", "rerun"):
        result_df = catalogue.catalogue_replay(spark, awkward_dir, store_dir)
        assert_same_rows(
            collect_rows(result_df),
            [
                tuple(map(row.get, result_df.columns))
                for row in expected.products.values()
            ],
        )

    store = Store(spark, awkward_dir, store_dir)
    outcomes_df = store.read(catalogue.REQUEST_OUTCOMES)
    assert collect_rows(outcomes_df, "request_id", "status") == sorted(
        expected.statuses.items()
    )
    assert outcomes_df.filter("message IS NULL").isEmpty()
    assert_same_rows(
        collect_rows(store.read(OPERATION_LOGS), *LOG_COLUMNS), expected.log
    )
    assert collect_archived_records(
        store.read(DELETED_RECORDS_ARCHIVE)
    ) == sort_by_product_id(expected.archive)


def test_deleted_products_round_trip_through_archive(spark, awkward_dir, tables):
    expected = sort_by_product_id(Catalogue(tables).apply("DELETE").archive)
    archive_df = catalogue.archive_deleted(spark, awkward_dir)
    assert expected and collect_archived_records(archive_df) == expected
    restored = collect_rows(
        archive_df, "record_id", "product_name", "unit_price", "units_in_stock"
    )
    assert restored == [tuple(snapshot.values()) for snapshot in expected]


def test_audit_log_records_each_change_movement_and_alert_once(
    spark, awkward_dir, store_dir, tables
):
    expected = [
        ("products", *entry)
        for op in ("ADD", "UPDATE", "DELETE")
        for entry in Catalogue(tables).apply(op).log
    ]
    for operation, events_sql in (
        ("UPDATE", movements_sql()),
        ("ALERT", alerts_sql("changed_at")),
    ):
        sql = f"SELECT 'inventory', '{operation}', change_id, product_id, changed_at, user_name FROM {events_sql}"
        expected += run_sql(awkward_dir, sql).fetchall()

    catalogue.audit_log(spark, awkward_dir, store_dir)
    log_df = catalogue.audit_log(spark, awkward_dir, store_dir)
    assert_same_rows(collect_rows(log_df, "table_name", *LOG_COLUMNS), expected)
    assert collect_rows(log_df, "count(DISTINCT log_id)", "min(log_id) > 0") == [
        (len(expected), True)
    ]
    stock_after = dict(
        run_sql(
            awkward_dir,
            f"SELECT change_id, stock_after FROM {alerts_sql('changed_at')}",
        ).fetchall()
    )
    alerts = collect_rows(
        log_df.filter("operation_type = 'ALERT'"), "source_id", "additional_info"
    )
    assert all(
        message.endswith(f" {stock_after[change_id]}") for change_id, message in alerts
    )


def test_deleted_product_id_is_not_reused(spark, export, store_dir):
    requests = [request(1, "ADD", **NEW_SAW), request(2, "DELETE", product_id=7)]
    data_dir = export(**SHOP_TABLES, product_requests=requests)
    catalogue.catalogue_replay(spark, data_dir, store_dir)

    write_table(
        f"{data_dir}/product_requests.parquet",
        PRODUCT_REQUESTS,
        [*requests, request(3, "ADD", **NEW_SAW)],
    )
    added_df = catalogue.add_products(spark, data_dir, store_dir)
    assert collect_rows(added_df) == [(3, "OK", 9, "TOOACM0008", "Saw", 10, 0, 0)]
    assert collect_rows(Store(spark, data_dir, store_dir).read(PRODUCTS), "product_id")[
        4:
    ] == [(5,), (9,)]


def test_late_update_does_not_overwrite_newer_column_values(spark, export, store_dir):
    data_dir = export(
        **SHOP_TABLES,
        product_requests=[request(2, "UPDATE", product_id=1, unit_price=-5)],
    )
    catalogue.update_products(spark, data_dir, store_dir)
    late_request = request(
        1, "UPDATE", product_id=1, product_name="Mallet", unit_price=7
    )
    write_table(
        f"{data_dir}/product_requests.parquet", PRODUCT_REQUESTS, [late_request]
    )
    updated_df = catalogue.update_products(spark, data_dir, store_dir).filter(
        "product_id = 1"
    )
    assert collect_rows(updated_df, "product_name", "unit_price", "updates") == [
        ("Mallet", -5, 2)
    ]


def test_id_sequence_continues_across_runs(spark, export, store_dir):
    data_dir = export(
        **SHOP_TABLES,
        product_requests=[request(2, "ADD"), request(3, "ADD", product_id=40)],
    )
    catalogue.assign_ids(spark, data_dir, store_dir)
    write_table(
        f"{data_dir}/product_requests.parquet",
        PRODUCT_REQUESTS,
        [request(1, "ADD"), request(2, "ADD")],
    )
    assert collect_rows(catalogue.assign_ids(spark, data_dir, store_dir)) == [
        (1, 42, True),
        (2, 41, True),
        (3, 40, False),
    ]
