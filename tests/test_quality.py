"""Tests for the tables written by the data quality checks. Their results are compared against SQL elsewhere."""

import json

from stockwright.plans import quality
from stockwright.plans.orders import merge_line_changes
from stockwright.schema import REJECTED_ROWS
from stockwright.sources.store import Store
from tests.shop import SHOP_TABLES
from tests.support import change, collect_rows


def test_every_checked_row_is_accepted_or_quarantined_once(
    spark, awkward_dir, store_dir
):
    quality.check_columns(spark, awkward_dir, store_dir)
    checked_df = quality.check_columns(spark, awkward_dir, store_dir)
    store = Store(spark, awkward_dir, store_dir)
    written_count = (
        store.read(quality.ACCEPTED_CHANGES).count()
        + store.read(quality.ACCEPTED_REQUESTS).count()
    )
    assert written_count == checked_df.filter("accepted").count()
    rejected_rows = collect_rows(
        checked_df.filter("NOT accepted"), "string(source_id)", "reasons"
    )
    assert collect_rows(store.read(REJECTED_ROWS), "row_key", "reason") == rejected_rows


def test_duplicate_inserts_are_quarantined_with_full_row_data(
    spark, awkward_dir, store_dir
):
    rejected_df = quality.check_unique(spark, awkward_dir, store_dir).filter(
        "outcome <> 'ACCEPTED'"
    )
    quarantined_rows = collect_rows(
        Store(spark, awkward_dir, store_dir).read(REJECTED_ROWS), "row_data", "reason"
    )
    actual = sorted(
        (json.loads(row_data)["change_id"], reason)
        for row_data, reason in quarantined_rows
    )
    assert actual == collect_rows(rejected_df, "change_id", "outcome")


def test_merge_is_idempotent_and_quarantines_incomplete_lines_once(
    spark, export, store_dir
):
    changes = [
        change(1, "LINE", "UPDATE", 10, product_id=1, unit_price=9, quantity=5),
        change(2, "LINE", "UPDATE", 10, product_id=1, unit_price=8),
        change(3, "LINE", "DELETE", 10, product_id=2),
        change(4, "LINE", "DELETE", 10),
    ]
    data_dir = export(**SHOP_TABLES, order_changes=changes * 2)
    for _ in ("first run", "rerun"):
        lines_df = merge_line_changes(spark, data_dir, store_dir)
        assert collect_rows(lines_df.filter("order_id = 10")) == [
            (10, 1, 9, 5, None, 1)
        ]
    rejected_df = Store(spark, data_dir, store_dir).read(REJECTED_ROWS)
    assert collect_rows(rejected_df, "row_key", "reason") == [
        ("2", "quantity:null"),
        ("4", "product_id:null"),
    ]


def test_initial_load_has_no_foreign_key_violations(spark, awkward_dir, store_dir):
    load_counts_df = quality.store_initial_load(spark, awkward_dir, store_dir)
    assert quality.check_foreign_keys(spark, awkward_dir, store_dir).isEmpty()
    rejected_counts_df = (
        Store(spark, awkward_dir, store_dir)
        .read(REJECTED_ROWS)
        .groupBy("table_name")
        .count()
    )
    assert collect_rows(rejected_counts_df) == collect_rows(
        load_counts_df.filter("rejected > 0"), "table_name", "rejected"
    )
