"""Check reports against hand-calculated results on small datasets with ties, nulls and boundary values."""

from decimal import Decimal

import pytest

from stockwright.jobs import JOBS
from tests.shop import SHOP_TABLES
from tests.support import change, files, request, collect_rows, table

LINE_COLUMNS = "order_id product_id unit_price quantity"
STOCK_COLUMNS = "warehouse_id product_id quantity"


@pytest.fixture
def run(spark, export):
    """Run a job on the sample shop data with optional table overrides. Return each row as a string, with "-" for null."""

    def format_value(value):
        return (
            "-"
            if value is None
            else (
                f"{float(value):.10g}"
                if isinstance(value, (Decimal, float))
                else str(value)
            )
        )

    def run_job(job_name, tables=(), **options):
        result_df = JOBS[job_name](
            spark, export(**SHOP_TABLES | dict(tables)), **options
        )
        return [" ".join(map(format_value, row)) for row in collect_rows(result_df)]

    return run_job


def make_line_change(
    change_id, op, order_id, product_id, quantity, timestamp="2025-01-02", unit_price=10
):
    return change(
        change_id,
        "LINE",
        op,
        order_id,
        timestamp,
        product_id=product_id,
        quantity=quantity,
        unit_price=unit_price,
    )


def test_repeat_deliveries(run):
    deliveries = files(
        ("a.csv", "x\n"),
        ("A.csv", "x\r\n"),
        ("a.csv", None),
        ("b.txt", ""),
        ("c.csv", "x\n"),
    )
    deliveries[4]["received_at"] = "2024-12-31"
    expected = ["1 5 2 1 2", "2 2 1 1 3", "3 3 1 2 0", "4 3 2 1 0", "5 5 1 1 2"]
    assert run("repeat_deliveries", {"deliveries": deliveries}) == expected


def test_product_codes(run):
    tables = {
        "product_categories": table(
            "category_id category_name", (1, "Tools"), (2, "łó")
        ),
        "products": table(
            "product_id category_id supplier_id",
            (9, 1, 1),
            (2, 2, 1),
            (3, None, None),
            (4, 1, 404),
        ),
    }
    expected = [
        "2 OK 1 ŁÓACM0001 1",
        "3 NO_CATEGORY - - -",
        "4 NO_SUPPLIER - - -",
        "9 OK 2 TOOACM0002 1",
    ]
    assert run("product_codes", tables) == expected


def test_blocked_deletes(run):
    tables = {
        "order_details": table(
            LINE_COLUMNS, (404, 1, 1, 0), (10, 1, 1, -1), (10, 404, 1, 1)
        ),
        "inventory": table(STOCK_COLUMNS, (404, 2, None)),
    }
    assert run("blocked_deletes", tables) == [
        "1 2 0 True",
        "2 0 1 True",
        "3 0 0 False",
        "4 0 0 False",
        "5 0 0 False",
    ]


def test_duplicate_products(run):
    products = table(
        "product_id product_name supplier_id",
        *[(0, "Long  Łom", None), (1, " long łom ", None), (4, "long lom", None)],
        *[(3, "Saw", 1), (2, "SAW", 1), (5, "Saw", None)],
    )
    assert run("duplicate_products", {"products": products}) == [
        "0 1 2 0",
        "1 1 2 2",
        "2 2 2 2",
        "3 2 2 1",
    ]


def test_product_history(run):
    requests = [
        request(1, "UPDATE", product_id=1, unit_price="10.004", units_in_stock=3),
        request(2, "UPDATE", product_id=1, unit_price="10.005"),
        request(3, "UPDATE", product_id=1, product_name="x" * 101, unit_price=1),
        request(4, "UPDATE", product_id=1, product_name="", unit_price=10),
    ]
    assert run(
        "product_history",
        {"products": SHOP_TABLES["products"][:1], "product_requests": requests * 2},
    ) == [
        "1 0 Hammer 10 - 2025-01-02 00:00:00 -",
        "1 1 Hammer 10.01 2025-01-02 00:00:00 2025-01-02 00:00:00 2",
        "1 2 Hammer 10 2025-01-02 00:00:00 - 4",
    ]


def test_line_price_audit(run):
    requests = [
        request(request_id, "UPDATE", product_id=1, unit_price=price)
        for request_id, price in enumerate([7, "8.005", 10**8])
    ]
    line_changes = [
        make_line_change(1, "INSERT", 9, 1, None, "2025-01-01 23:59:59.999999"),
        make_line_change(2, "UPDATE", 9, 1, 1),
        make_line_change(3, "INSERT", 9, 404, 1),
    ]
    actual = run(
        "line_price_audit",
        {"product_requests": requests, "order_changes": line_changes * 2},
    )
    assert actual == ["1 1 10 10 - 0", "2 1 10 8.01 1 1.99"]


def test_daily_stock_levels(run):
    line_changes = [
        make_line_change(1, "INSERT", 9, 1, 2, "2024-06-01"),
        make_line_change(2, "UPDATE", 9, 1, 1),
        make_line_change(3, "INSERT", 9, 2, 4, "2025-01-03"),
    ]
    tables = {
        "order_changes": line_changes,
        "inventory": table(STOCK_COLUMNS, (1, 1, 8), (2, 1, 99), (1, 2, None)),
    }
    assert run("daily_stock_levels", tables, start="2025-01-01", end="2025-01-02") == [
        *("1 2025-01-01 0 6 False", "1 2025-01-02 1 5 True"),
        *("2 2025-01-01 0 - False", "2 2025-01-02 0 - False"),
    ]


def test_stock_drift(run):
    line_changes = [
        make_line_change(1, "UPDATE", 10, 1, 3),
        make_line_change(2, "DELETE", 10, 2, None),
        make_line_change(3, "INSERT", 404, 3, 5),
        make_line_change(4, "INSERT", 9, 5, None),
    ]
    assert run("stock_drift", {"order_changes": line_changes * 2}) == [
        "1 3 1 2",
        "2 0 -3 3",
        "3 5 5 0",
        "5 0 0 0",
    ]


def test_warehouse_allocation(run):
    line_changes = [
        make_line_change(2, "INSERT", 9, 1, 4),
        make_line_change(1, "INSERT", 8, 1, 3),
        make_line_change(3, "UPDATE", 9, 1, 1),
        make_line_change(4, "INSERT", 9, 2, 1),
    ]
    tables = {
        "order_changes": line_changes,
        "inventory": table(
            STOCK_COLUMNS, (1, 1, 3), (2, 1, -5), (3, 1, "2.5"), (1, 2, None)
        ),
    }
    assert run("warehouse_allocation", tables) == [
        "1 1 1 3",
        "2 - 1 1.5",
        "2 3 1 2.5",
        "4 - 2 1",
    ]


def test_stock_reconciliation(run):
    tables = {
        "products": table(
            "product_id units_in_stock", (1, 3), (2, 3), (3, 3), (4, None)
        ),
        "inventory": table(
            STOCK_COLUMNS,
            (1, 1, 5),
            (404, 1, -2),
            (1, 2, 3),
            (2, 2, None),
            (1, 3, 1),
            (1, 404, None),
        ),
    }
    assert run("stock_reconciliation", tables) == [
        *("1 3 2 3 0 MATCH", "2 3 2 3 0 UNKNOWN", "3 3 1 1 -2 MISMATCH"),
        *("4 - 0 - - NO_STOCK_ROW", "404 - 1 - - NO_PRODUCT"),
    ]


def test_reorder_suggestions(run):
    tables = {
        "products": table(
            "product_id reorder_level units_on_order discontinued",
            (1, 5, 1, None),
            (2, 1, None, 0),
            (3, 9, 0, 1),
            (4, 2, 2, 0),
        ),
        "order_headers": table(
            "order_id order_date",
            (1, "2024-10-02 23:59:59"),
            (2, "2024-10-03"),
            (3, "2025-01-01"),
        ),
        "order_details": table(
            LINE_COLUMNS, (1, 1, 1, 100), (2, 1, 1, 16), (3, 1, 1, 100), (2, 2, 1, -3)
        ),
    }
    assert run("reorder_suggestions", tables, today="2025-01-01") == [
        "1 - 8 16 2 45",
        "2 - 0 0 1 -",
    ]


def test_stock_valuation(run):
    inventory = table(
        STOCK_COLUMNS, (1, 1, 8), (1, 5, "0.335"), (1, 4, -1), (2, 2, None), (2, 404, 1)
    )
    expected = ["1 - 1 1 0 0 0", "1 1 2 0 0 81.01 1.01", "2 2 1 0 1 0 0"]
    assert run("stock_valuation", {"inventory": inventory}, year=2024) == expected


def test_active_periods(run):
    expected = ["MONTHLY 2024-02-01", "QUARTERLY 2024-01-01", "YEARLY 2024-01-01"]
    assert run("active_periods", start="2024-01-31 08:00", end="2024-02-02") == expected
    assert run("active_periods", start="2024-02-02", end="2024-12-31") == []


def test_period_totals(run):
    assert run(
        "period_totals",
        {
            "order_details": table(
                LINE_COLUMNS, (11, 404, "0.01", "0.5"), (12, 4, 1, -1), (404, 1, 1, 1)
            )
        },
    ) == [
        *(
            "DAILY 2024-01-31 2024-02-01 1 0.5 0.01 0.01",
            "DAILY 2024-02-01 2024-02-02 1 -1 -1 -1",
        ),
        *(
            "MONTHLY 2024-01-01 2024-02-01 1 0.5 0.01 0.01",
            "MONTHLY 2024-02-01 2024-03-01 1 -1 -1 -1",
        ),
        *(
            "QUARTERLY 2024-01-01 2024-04-01 2 -0.5 -1 -0.5",
            "YEARLY 2024-01-01 2025-01-01 2 -0.5 -1 -0.5",
        ),
    ]


def test_top_sellers_by_period(run):
    actual = run("top_sellers_by_period", places=2)
    assert [row for row in actual if row.startswith(("MONTHLY 2024-02", "YEARLY"))] == [
        *(
            "MONTHLY 2024-02-01 category 1 Garden 4",
            "MONTHLY 2024-02-01 category 2 Tools 4",
        ),
        *(
            "MONTHLY 2024-02-01 product 1 Loose 9",
            "MONTHLY 2024-02-01 product 2 Hammer 4",
        ),
        *(
            "YEARLY 2024-01-01 category 1 Garden 9",
            "YEARLY 2024-01-01 category 2 Tools 6",
        ),
        *(
            "YEARLY 2024-01-01 product 1 Loose 9",
            "YEARLY 2024-01-01 product 2 Hammer 8",
        ),
    ]


def test_product_sales(run):
    assert run("product_sales", start="2024-01-31 23:59:59") == [
        "2024-01-31 23:59:59 Hammer Garden 2 24 12",
        "2024-02-01 00:00:00 Hammer Tools 4 40 10",
        "2024-02-01 00:00:00 Rake Garden 4 40 10",
    ]


def test_product_monthly_trend(run):
    order_lines = table(
        LINE_COLUMNS,
        (10, 1, 1, 1),
        (11, 1, 2, 2),
        (10, 404, 5, 1),
        (12, 404, 3, 1),
        (10, 2, 1, -1),
        (14, 1, 7, 1),
    )
    assert run("product_monthly_trend", {"order_details": order_lines}) == [
        *(
            "1 2024-01-01 3 5 1.5 1 - -",
            "1 2024-03-01 1 7 7 1 - -",
            "2 2024-01-01 -1 -1 1 3 - -",
        ),
        *("404 2024-01-01 1 5 5 1 - 3", "404 2024-02-01 1 3 3 1 5 -"),
    ]


def test_product_abc_classes(run):
    order_lines = table(
        LINE_COLUMNS, (404, 3, 80, 1), (10, 2, 15, 1), (10, 1, 5, 1), (10, 4, 9, -1)
    )
    expected = [
        "1 5 3 100 C",
        "2 15 2 95 B",
        "3 80 1 80 A",
        "4 -9 5 100 C",
        "5 0 4 100 C",
    ]
    assert run("product_abc_classes", {"order_details": order_lines}) == expected


def test_sales_cube(run):
    assert run(
        "sales_cube",
        {"order_details": table(LINE_COLUMNS, (10, 1, 2, 1), (10, 4, 3, 1))},
    ) == [
        *(
            "0 2024 - - 1 1 3",
            "0 2024 Tools - 1 1 2",
            "1 2024 - - 1 1 3",
            "1 2024 Tools - 1 1 2",
        ),
        *("2 2024 - - 1 2 5", "3 2024 - - 1 2 5"),
        *("4 - - - 1 1 3", "4 - Tools - 1 1 2", "5 - - - 1 1 3", "5 - Tools - 1 1 2"),
        *("6 - - - 1 2 5", "7 - - - 1 2 5"),
    ]


def test_net_order_value(run):
    statuses = [None, "PAID", " cancelled ", "CANCELLED", "NEW"]
    orders = [
        order | {"status": status}
        for order, status in zip(SHOP_TABLES["order_headers"], statuses)
    ]
    expected = ["2024-01-01 59 0 10 49 2 24.5", "2024-02-01 89 89 0 0 0 -"]
    assert run("net_order_value", {"order_headers": orders}) == expected


def test_revenue_running_totals(run):
    tables = {
        "order_headers": table(
            "order_id order_date",
            (1, "2024-01-03"),
            (2, "2024-12-04"),
            (3, "2024-12-25"),
            (4, "2025-01-01"),
        ),
        "order_details": table(
            LINE_COLUMNS,
            (1, 1, 1, 1),
            (2, 1, 10, 1),
            (3, 1, 100, 1),
            (4, 1, 1000, 1),
            (4, 4, 5, 1),
        ),
    }
    assert run(
        "revenue_running_totals", tables, start="2024-12-31", end="2025-01-01"
    ) == [
        *("1 2024-12-31 0 100 110 111 0", "1 2025-01-01 1000 1000 1100 1000 1"),
        *("2 2024-12-31 0 0 0 0 0", "2 2025-01-01 0 0 0 0 0"),
    ]


def test_supplier_scorecard(run):
    tables = {
        "suppliers": table("supplier_id company_name", (1, "Acme"), (2, "Acme")),
        "products": table(
            "product_id supplier_id reorder_level",
            (1, 1, 8),
            (2, 1, None),
            (3, 1, 0),
            (4, None, 9),
        ),
        "order_details": table(
            LINE_COLUMNS, (404, 2, 1, 3), (10, 1, 2, 5), (11, 1, 2, -2), (10, 4, 1, 99)
        ),
    }
    assert run("supplier_scorecard", tables) == ["1 3 2 9 2 2 1", "2 0 0 0 0 0 -"]


def test_shipping_punctuality(run):
    orders = table(
        "order_id order_date required_date shipped_date status",
        (1, "2024-12-01 23:00", "2024-12-02", "2024-12-02 23:59", None),
        (2, "2024-12-01", "2024-12-02 23:59", "2024-12-03", "SHIPPED"),
        (3, "2024-12-05", None, "2024-12-04", "SHIPPED"),
        (4, "2024-12-05", "2024-12-31 23:59", None, "NEW"),
        (5, "2024-12-05", "2025-01-01", None, "NEW"),
        (6, "2024-12-05", "2024-12-06", None, " Cancelled"),
    )
    assert run(
        "shipping_punctuality", {"order_headers": orders}, today="2025-01-01"
    ) == ["2024-12-01 - 5 3 1 1 1.5"]


def test_price_elasticity(run):
    order_lines = table(
        LINE_COLUMNS,
        (1, 1, 1, 16),
        (2, 1, 2, 4),
        (3, 1, 4, 1),
        (4, 1, 0, 9),
        (1, 5, 50, 7),
        (1, 2, 3, 1),
        (2, 2, 3, 2),
        (3, 2, 9, -1),
    )
    assert run("price_elasticity", {"order_details": order_lines}) == [
        "1 4 1 -2",
        "2 2 0 -",
    ]


def test_stream_sales_lines(run):
    order_changes = [
        change(1, "ORDER", "INSERT", 9, order_date="2025-01-02")
        | {"received_at": "2025-03-01"},
        make_line_change(2, "INSERT", 9, 1, 1, "2025-01-01 23:59:59.999999"),
        make_line_change(3, "INSERT", 9, 4, 2),
        make_line_change(4, "INSERT", 9, 404, None, "2025-01-03"),
        make_line_change(5, "INSERT", 9, 1, 1, "2025-01-03 00:00:00.000001"),
    ]
    expected = [
        "3 1 9 2025-01-02 00:00:00 4 Loose - 20",
        "4 1 9 2025-01-02 00:00:00 404 - - -",
    ]
    assert run("stream_sales_lines", {"order_changes": order_changes * 2}) == expected


def test_stream_hourly_demand(run):
    order_changes = [
        make_line_change(1, "INSERT", 9, 2, "0.5", "2025-01-02 09:59:59.999999", "0.01")
        | {"received_at": "2025-03-01"},
        make_line_change(2, "INSERT", 9, 3, "0.5", "2025-01-02 09:00", "0.01"),
        make_line_change(3, "INSERT", 9, 2, -1, "2025-01-02 10:00"),
        make_line_change(4, "UPDATE", 9, 2, 5),
        make_line_change(5, "INSERT", 9, 4, 5),
    ]
    expected = ["2 2025-01-02 09:00:00 2 1 0.01", "2 2025-01-02 10:00:00 1 -1 -10"]
    assert run("stream_hourly_demand", {"order_changes": order_changes * 2}) == expected
