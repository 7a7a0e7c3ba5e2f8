"""Validate sketch estimates against exact counts and models against holdout data."""

import math
from datetime import date

import numpy as np
import pytest

from stockwright.learning.customers import recommend_products
from stockwright.plans import models, reports
from stockwright.plans.common_sql import (
    round_money_sql,
    dated_lines_sql,
    explode_periods_sql,
)
from tests.support import run_sql, read_export, collect_rows, table

ORDER_MONTH_SQL = "date_trunc('month', order_date)::DATE"


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_counts(spark, any_dir):
    count_exprs = "count(*), count(DISTINCT customer_id), count(DISTINCT product_id)"
    sql = f"SELECT period_type, period_start, {count_exprs} FROM {explode_periods_sql(dated_lines_sql())} GROUP BY 1, 2 ORDER BY 1, 2"
    exact = run_sql(any_dir, sql).fetchall()
    estimated = collect_rows(reports.approx_period_reach(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, any_dir):
    values_sql = f"SELECT {ORDER_MONTH_SQL} AS month, {round_money_sql('sum(amount)')} AS value FROM {dated_lines_sql()} GROUP BY order_id, month"
    values_by_month = dict(
        run_sql(
            any_dir, f"SELECT month, list(value) FROM ({values_sql}) GROUP BY month"
        ).fetchall()
    )
    estimated = collect_rows(reports.approx_order_value_quantiles(spark, any_dir))
    assert [row[:2] for row in estimated] == [
        (month, len(values_by_month[month])) for month in sorted(values_by_month)
    ]
    for month, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values_by_month[month]
            assert (
                sum(value < quantile for value in values_by_month[month])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(value <= quantile for value in values_by_month[month])
                >= (probability - 0.005) * count - 1
            )


def test_approx_frequent_products_includes_heavy_hitters_and_excludes_rare_names(
    spark, any_dir
):
    counts_sql = f"SELECT {ORDER_MONTH_SQL} AS month, product_name, count(*) AS n FROM {dated_lines_sql()} WHERE product_name IS NOT NULL"
    exact = run_sql(
        any_dir,
        f"SELECT *, sum(n) OVER (PARTITION BY month) FROM ({counts_sql} GROUP BY 1, 2)",
    ).fetchall()
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_frequent_products(spark, any_dir))
    }
    for month, name, line_count, total in exact:
        if (month, name) in estimated:
            assert line_count >= 0.004 * total
            assert estimated[month, name] == (
                total,
                pytest.approx(line_count, abs=math.ceil(0.001 * total)),
            )
        else:
            assert line_count < 0.005 * total


def drop_later_lines(tables):
    holdout_order_ids = {
        order["order_id"]
        for order in tables["order_headers"]
        if str(order["order_date"]) >= "2024-09-30"
    }
    tables["order_details"] = [
        line
        for line in tables["order_details"]
        if line["order_id"] not in holdout_order_ids
    ]


def change_later_outcomes(tables):
    for order in tables["order_headers"]:
        if str(order["order_date"]) >= "2024-07-01":
            order.update(shipped_date=order["order_date"], status="CANCELLED")


def drop_later_labels_and_change_case(tables):
    for product in tables["products"]:
        if str(product["created_at"]) >= "2021-03-01":
            product.update(
                category_id=None, product_name=product["product_name"].replace("a", "A")
            )


def test_recommendations_consider_fifth_ranked_category(spark):
    customer_rows = [
        (1, 10 * category + n, category)
        for category in range(1, 6)
        for n in range(1 if category == 5 else 2)
    ]
    other_rows = [(2, 59, 5), *((3, 90 + n, 9) for n in range(10))]
    purchases_df = spark.createDataFrame(
        customer_rows + other_rows,
        "customer_id bigint, product_id bigint, category_id bigint",
    )
    recommendations_df = recommend_products(purchases_df, places=1).filter(
        "customer_id = 1"
    )
    assert collect_rows(recommendations_df, "product_id", "score") == [(59, 2.25)]
