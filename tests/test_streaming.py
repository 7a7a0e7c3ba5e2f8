"""Tests for file-based streaming services: out-of-order input, duplicates across batches, and failure recovery."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockwright.plans import refresh
from stockwright.plans.inventory import book_stock_movements
from stockwright.schema import (
    INVENTORY,
    OPERATION_LOGS,
    ORDER_CHANGES,
    PRODUCT_REQUESTS,
)
from stockwright.sources.store import Store
from stockwright.streaming import live_sales, live_sales_sql, tables, tables_sql
from stockwright.streaming.service import Service
from tests.shop import SHOP_TABLES
from tests.support import (
    assert_matches_sql,
    change,
    read_export,
    collect_rows,
    write_table,
)

SERVICES = [
    (tables.stream_inventory, tables_sql.STREAM_INVENTORY),
    (tables.stream_low_stock_alerts, tables_sql.STREAM_LOW_STOCK_ALERTS),
    (tables.stream_summaries, tables_sql.STREAM_SUMMARIES),
    (tables.stream_product_updates, tables_sql.STREAM_PRODUCT_UPDATES),
    (live_sales.stream_sales_lines, live_sales_sql.STREAM_SALES_LINES),
    (live_sales.stream_hourly_demand, live_sales_sql.STREAM_HOURLY_DEMAND),
]


@pytest.fixture
def feed_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("feed")


def stop_before_batch_commit(patch):
    """Make every service fail after writing a micro-batch, but before Spark commits it to the checkpoint."""
    original_start = Service.start

    def failing_start(service, *args):
        def handle_then_fail(*batch_args):
            service.handle(*batch_args)
            raise InterruptedError

        return original_start(
            Service(service.store, service.name, handle_then_fail), *args
        )

    patch.setattr(Service, "start", failing_start)


@pytest.mark.parametrize(
    "job, sql", SERVICES, ids=[job.__name__ for job, _ in SERVICES]
)
def test_output_is_unaffected_by_batching_duplicates_and_restarts(
    spark, awkward_dir, store_dir, feed_dir, monkeypatch, job, sql
):
    feed_table = (
        PRODUCT_REQUESTS if job is tables.stream_product_updates else ORDER_CHANGES
    )
    rows = read_export(awkward_dir)[feed_table.name]
    random.Random(8).shuffle(rows)
    if job is tables.stream_low_stock_alerts:
        rows.sort(key=lambda row: (row["received_at"], row["change_id"]))
    midpoint = len(rows) // 2

    write_table(feed_dir / "first.parquet", feed_table, rows[:midpoint])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        stop_before_batch_commit(patch)
        job(spark, awkward_dir, store_dir, feed_dir=feed_dir)
    write_table(
        feed_dir / "second.parquet", feed_table, rows[midpoint:] + rows[:midpoint:3]
    )
    assert_matches_sql(
        job(spark, awkward_dir, store_dir, feed_dir=feed_dir), awkward_dir, sql
    )

    log_entries = collect_rows(
        Store(spark, awkward_dir, store_dir).read(OPERATION_LOGS),
        "operation_type",
        "source_id",
    )
    assert len(set(log_entries)) == len(log_entries)


def test_operator_state_is_persisted_without_changing_session_config(
    spark, export, store_dir, feed_dir
):
    line_change = change(1, "LINE", "INSERT", 1, product_id=1, unit_price=1, quantity=2)
    write_table(feed_dir / "lines.parquet", ORDER_CHANGES, [line_change])
    live_sales.stream_hourly_demand(
        spark, export(**SHOP_TABLES), store_dir, feed_dir=feed_dir
    )
    assert list(Path(store_dir).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_failed_refresh_is_logged_and_retried(spark, export, store_dir, monkeypatch):
    failures = [OSError("disk full")]

    def fail_once(store, feed):
        if failures:
            raise failures.pop()
        refresh.apply_changes(store, feed)

    monkeypatch.setattr(tables, "apply_changes", fail_once)
    data_dir = export(**SHOP_TABLES, order_changes=[change(1, "ORDER", "DELETE", 12)])
    yearly_df = tables.stream_summaries(spark, data_dir, store_dir).filter(
        "period_type = 'YEARLY'"
    )
    assert collect_rows(yearly_df, "total_revenue") == [(68,)]
    assert collect_rows(
        Store(spark, data_dir, store_dir).read(OPERATION_LOGS), "operation_type"
    ) == [("ERROR",)]


def test_landing_load_recovers_from_interruption_and_malformed_file(
    spark, export, store_dir, feed_dir, monkeypatch
):
    data_dir = export()
    (feed_dir / "first.csv").write_text("company_name\nFirst")
    # Synthetic JSON file, intentionally truncated.
    (feed_dir / "bad.json").write_text('[{"company_name": "Lo')
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        stop_before_batch_commit(patch)
        tables.stream_landing_load(spark, data_dir, store_dir, landing_dir=feed_dir)
    tables.stream_landing_load(spark, data_dir, store_dir, landing_dir=feed_dir)

    (feed_dir / "first.csv").write_text("company_name\nSame name")
    (feed_dir / "_second.csv").write_text("company_name\nUnderscore")
    loaded_df = tables.stream_landing_load(
        spark, data_dir, store_dir, landing_dir=feed_dir
    )
    assert collect_rows(loaded_df, "record_name") == [
        ("First",),
        ("Same name",),
        ("Underscore",),
    ]
    assert collect_rows(loaded_df, "record_id") == [(1,), (2,), (3,)]


def test_service_with_trigger_interval_keeps_running(
    spark, export, store_dir, feed_dir
):
    store = Store(spark, export(**SHOP_TABLES), store_dir)
    stream_df = spark.readStream.schema(ORDER_CHANGES.ddl).parquet(str(feed_dir))
    query = Service(
        store, "stock", lambda batch_df, _: book_stock_movements(store, batch_df)
    ).start(stream_df, "100 milliseconds")
    try:
        for change_id, expected_quantity in ((1, 6), (2, 4)):
            line_change = change(
                change_id,
                "LINE",
                "INSERT",
                change_id,
                product_id=1,
                unit_price=1,
                quantity=2,
            )
            write_table(feed_dir / "_draft", ORDER_CHANGES, [line_change])
            (feed_dir / "_draft").rename(feed_dir / f"{change_id}.parquet")
            query.processAllAvailable()
            assert collect_rows(store.read(INVENTORY), "quantity") == [
                (expected_quantity,)
            ]
    finally:
        query.stop()
