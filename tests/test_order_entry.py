import random

from stockwright.plans import orders, summaries
from stockwright.schema import (
    OPERATION_LOGS,
    ORDER_DETAILS,
    ORDER_HEADERS,
    REJECTED_ROWS,
)
from stockwright.sources.store import Store
from tests import row_by_row
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, change, read_export, collect_rows

LINE = {"product_id": 1, "unit_price": 10, "quantity": 4}


def test_each_write_is_validated_against_state_from_earlier_writes(
    spark, export, store_dir
):
    cases = [
        (change(1, "ORDER", "DELETE", 13), "HAS_LINES"),
        (change(2, "LINE", "DELETE", 13, product_id=4), "OK"),
        (change(3, "ORDER", "DELETE", 13), "OK"),
        (change(4, "LINE", "INSERT", 13, **LINE), "NO_PARENT"),
        (change(5, "ORDER", "UPDATE", 13, status="x" * 21), "NOT_FOUND"),
        (change(6, "ORDER", "INSERT", 13, status="x" * 21), "BAD_VALUE"),
        (change(7, "ORDER", "INSERT", 13, order_date="2025-01-02"), "OK"),
        (change(8, "LINE", "INSERT", 13, **LINE), "OK"),
        (change(9, "LINE", "INSERT", 13, **LINE), "DUPLICATE"),
    ]
    job_args = (
        spark,
        export(**SHOP_TABLES, order_changes=[write for write, _ in cases] * 2),
        store_dir,
    )
    expected = [
        (n, outcome, *((4, True) if n == 8 else (None, None)))
        for n, (_, outcome) in enumerate(cases, 1)
    ]
    for _ in ("first run", "rerun"):
        assert collect_rows(orders.order_entry_run(*job_args)) == expected
    store = Store(*job_args)
    assert collect_rows(
        store.read(ORDER_HEADERS).filter("order_id = 13"), "year(order_date)"
    ) == [(2025,)]
    assert collect_rows(
        store.read(ORDER_DETAILS).filter("order_id = 13"), "product_id", "quantity"
    ) == [(1, 4)]
    assert collect_rows(store.read(REJECTED_ROWS), "row_key") == [
        ("1",),
        ("4",),
        ("5",),
        ("6",),
        ("9",),
    ]
    assert collect_rows(store.read(OPERATION_LOGS), "operation_type", "source_id") == [
        ("ALERT", 8),
        ("UPDATE", 8),
    ]
    assert collect_rows(
        summaries.read_summaries(store).filter("period_type = 'YEARLY'"),
        "total_revenue",
    ) == [(40,), (139,)]


def test_random_change_feed_matches_row_by_row_reference(spark, export):
    rng = random.Random(1)
    changes = [
        change(
            n,
            rng.choice(["ORDER", "LINE"]),
            rng.choice(["INSERT", "INSERT", "UPDATE", "DELETE", "DELETE"]),
            rng.randint(10, 25),
        )
        | {
            "product_id": rng.choice([1, 1, 2, 4, 404, None]),
            "unit_price": 1,
            "quantity": rng.choice([1, -1, 2, None]),
        }
        | {
            "customer_id": rng.choice([None, None, None, 404]),
            "changed_at": f"2025-01-0{rng.randint(1, 3)}",
        }
        for n in range(600)
    ]
    data_dir = export(
        **{**SHOP_TABLES, "order_headers": SHOP_TABLES["order_headers"][1:]},
        order_changes=changes,
    )
    assert_same_rows(
        collect_rows(orders.order_entry_run(spark, data_dir)),
        row_by_row.simulate_order_entry(read_export(data_dir)),
    )


def test_sample_change_feed_matches_row_by_row_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        collect_rows(orders.order_entry_run(spark, data_dir)),
        row_by_row.simulate_order_entry(read_export(data_dir)),
    )
