"""Requirements for every job: it handles empty tables, and its query plans avoid patterns that fail at scale."""

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockwright import staging
from stockwright.jobs import JOBS
from stockwright.learning.customers import recommend_products
from stockwright.operators import sales
from stockwright.operators.changes import LINE, near_and_far
from stockwright.operators.entry import validate_writes
from stockwright.operators.ordering import Slices
from stockwright.operators.sales import compute_sales_delta
from stockwright.operators.summaries import (
    get_distinct_periods,
    summarise,
    summarise_categories,
)
from stockwright.plans import loader
from stockwright.plans.common import read_dated_lines, read_product_names
from stockwright.plans.refresh import merge_changes, initialise_summaries
from stockwright.plans.reports import product_sales
from stockwright.schema import DELIVERIES, ORDER_CHANGES, ORDER_DETAILS, ORDER_HEADERS
from stockwright.session import default_settings
from stockwright.sources import landing
from stockwright.sources.store import Store
from tests.shop import SHOP_TABLES
from tests.support import change, files, collect_rows

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# The value of spark.sql.shuffle.partitions in the test session.
SESSION_SHUFFLE_PARTITIONS = 3


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    captured_plans = []

    def patch_method(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def capture_plan(instance, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(instance)))
            return original(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, capture_plan)

    patch_method(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_method(type(spark.range(0)), "checkpoint", lambda df: df)
    return captured_plans


def test_landed_file_size_is_not_underestimated_for_broadcast(spark, export, tmp_path):
    (tmp_path / "large.csv").write_text(random.Random(9).randbytes(1_000_000).hex())
    new_files = loader.read_new_files(
        Store(spark, export()), tmp_path, landing.list_entries(spark, tmp_path)
    )
    assert (
        int(
            str(
                new_files.blocks._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        > 1_000_000
    )


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        product_sales(spark, sample_dir, start="2024-01-01", end="2024-02-01").explain(
            "formatted"
        )
    assert (
        "GreaterThanOrEqual(order_date,2024-01-01T00:00)" in explain_output.getvalue()
    )
    assert (
        "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>"
        in explain_output.getvalue()
    )


def get_max_shuffle_partitions(plans, *keys):
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return max(
        map(
            int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", "".join(plans))
        ),
        default=0,
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 40, raising=False)


def test_slice_count_can_exceed_shuffle_partitions(spark, small_tasks):
    assert Slices.of(spark.range(399), [], ["id"])[0].count == 10


def test_unaffected_rows_are_shuffled_only_on_initial_partitioning(
    spark, export, plans
):
    store = Store(
        spark,
        export(
            order_headers=[{"order_id": key} for key in (None, 1, 2, 3, 1000, 2000)]
        ),
    )
    for key, expected_rebalances in ((1, 2), (2, 1)):
        changes_df = spark.createDataFrame([(key,)], "order_id bigint")
        store.rewrite(
            ORDER_HEADERS,
            [0],
            lambda df, changes_df=changes_df: df.join(
                changes_df, "order_id", "left_anti"
            ),
            lambda df, changes_df=changes_df: near_and_far(df, changes_df),
        )
        assert plans[-1].count("REBALANCE") == expected_rebalances
    assert collect_rows(store.read(ORDER_HEADERS), "order_id") == [
        (None,),
        (3,),
        (1000,),
        (2000,),
    ]


def test_month_end_close_splits_off_unaffected_orders_and_lines_with_anti_join(
    spark, export, plans
):
    changes = [change(1, "LINE", "DELETE", 10, product_id=1)]
    close_df = JOBS["month_end_close"](
        spark, export(**SHOP_TABLES, order_changes=changes)
    )
    assert collect_rows(close_df, "order_count", "line_count") == [(5, 5)]
    assert (
        sum(
            bool(re.search(r"BroadcastHashJoin \[pmod.*order_id.*LeftAnti", plan))
            for plan in plans
        )
        == 2
    )


def test_validate_writes_prefilters_stored_rows_with_semi_join(spark, export, plans):
    store = Store(
        spark, export(**SHOP_TABLES, order_changes=[change(1, "ORDER", "DELETE", 10)])
    )
    assert collect_rows(
        validate_writes(store.read(ORDER_CHANGES), store.read), "outcome"
    ) == [("HAS_LINES",)]
    assert re.search(r"BroadcastHashJoin \[pmod.*order_id.*LeftSemi", "".join(plans))


def test_recommendation_parallelism_scales_with_purchases(spark, small_tasks):
    purchases_df = spark.range(60).selectExpr(
        "id DIV 3 AS customer_id", "id % 7 AS product_id", "1 AS category_id"
    )
    assert (
        get_max_shuffle_partitions(
            [get_physical_plan(recommend_products(purchases_df, 4))],
            "customer_id",
            "product_id",
        )
        > SESSION_SHUFFLE_PARTITIONS
    )


def test_summary_audit_aggregates_all_grains_per_product_in_one_shuffle(
    spark, export, plans
):
    JOBS["summary_audit"](spark, export(**SHOP_TABLES))
    assert re.search(
        r"keys=\[product_id#\d+L, period_type#\d+, period_start#\d+\]", "".join(plans)
    )
    assert not get_max_shuffle_partitions(
        plans, "product_id", "period_type", "period_start"
    )


def test_product_aggregates_are_written_without_second_shuffle(spark, export, plans):
    initialise_summaries(Store(spark, export(**SHOP_TABLES)))
    assert len(plans) == 3
    assert "REBALANCE" not in "".join(plans)


def test_parallelism_scales_with_baskets_for_every_bundle_size(
    spark, export, plans, small_tasks
):
    lines = [
        {"order_id": order, "product_id": product, "quantity": 1}
        for order in range(20)
        for product in range(5)
    ]
    assert JOBS["frequent_bundles"](spark, export(order_details=lines)).count() == 15
    assert (
        sum(
            get_max_shuffle_partitions([plan], "stem", "first", "second")
            > SESSION_SHUFFLE_PARTITIONS
            for plan in plans
        )
        == 3
    )


def test_dated_lines_use_shuffled_hash_join_for_large_orders_table(
    spark, export, small_tasks
):
    orders = [
        {"order_id": key, "order_date": day}
        for key, day in ((1, "2024-01-31"), (2, None), (None, "2024-02-01"))
    ]
    lines = [
        {"order_id": key, "product_id": product_id}
        for product_id, key in enumerate((1, 1, 2, 3, None))
    ]
    joined_df = read_dated_lines(
        Store(spark, export(order_headers=orders, order_details=lines))
    )
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert collect_rows(joined_df, "product_id", "day(order_date)") == [
        (0, 31),
        (1, 31),
    ]


def test_large_export_is_partitioned_without_shuffle_unless_small_files_result(
    spark, export, plans, small_tasks, tmp_path
):
    keys = [None, *range(1000, 1020)]
    single_file_store = Store(
        spark, export(order_headers=[{"order_id": key} for key in keys])
    )
    single_file_store.read(ORDER_HEADERS).repartition(len(keys)).write.parquet(
        str(tmp_path / "order_headers.parquet")
    )
    changes_df = spark.createDataFrame([(1,)], "order_id bigint")
    for store, expected_rebalances in (
        (single_file_store, 1),
        (Store(spark, tmp_path), 2),
    ):
        with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            store.rewrite(
                ORDER_HEADERS,
                [0],
                lambda df: df,
                lambda df: near_and_far(df, changes_df),
            )
        assert plans[-1].count("REBALANCE") == expected_rebalances
        assert collect_rows(store.read(ORDER_HEADERS), "order_id") == [
            (key,) for key in keys
        ]


def test_sales_delta_uses_one_shuffle(spark, export):
    before_df = staging.staged(read_dated_lines(Store(spark, export(**SHOP_TABLES))))
    delta_df = compute_sales_delta(before_df, before_df.filter("order_id <> 13"))
    assert get_physical_plan(delta_df).count("Exchange") == 1
    assert collect_rows(
        delta_df, "product_id", "line_count", "quantity", "revenue"
    ) == [(4, -1, -9, -9)]


def test_order_lookup_uses_shuffled_hash_join_for_many_frequent_itemsets(
    spark, export, plans, small_tasks
):
    lines = [
        {"order_id": order, "product_id": product, "quantity": 1}
        for order in range(5)
        for product in range(4)
    ]
    assert (
        collect_rows(
            JOBS["frequent_bundles"](spark, export(order_details=lines)), "together"
        )
        == [(5,)] * 5
    )
    assert (
        sum(
            bool(re.search(r"ShuffledHashJoin \[stem.*LeftSemi", plan))
            for plan in plans
        )
        == 2
    )


def test_first_close_copies_unaffected_rows_of_large_export_without_shuffle(
    spark, export, plans, small_tasks
):
    changes = [change(1, "LINE", "DELETE", 10, product_id=1)]
    close_df = JOBS["month_end_close"](
        spark, export(**SHOP_TABLES, order_changes=changes)
    )
    assert collect_rows(close_df, "order_count", "line_count") == [(5, 5)]
    merge_plans = [
        plan
        for plan in plans
        if re.search(r"BroadcastHashJoin \[pmod.*order_id.*LeftAnti", plan)
    ]
    assert [plan.count("REBALANCE") for plan in merge_plans] == [1, 1]


def test_write_deliveries_repartitions_single_partition_across_all_cores(
    spark, export, tmp_path, monkeypatch
):
    deliveries_df = (
        Store(spark, export(deliveries=files(*[("a.csv", "x")] * 12)))
        .read(DELIVERIES)
        .coalesce(1)
    )
    partition_counts = []
    original_map_in_arrow = type(deliveries_df).mapInArrow

    def capture_partition_count(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(deliveries_df), "mapInArrow", capture_partition_count)
    landing.write_deliveries(deliveries_df, tmp_path)
    assert partition_counts == [SESSION_SHUFFLE_PARTITIONS]
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == ["x"] * 12


@pytest.mark.parametrize("summary", [summarise, summarise_categories])
def test_totals_and_top_sellers_for_selected_periods_reuse_sales_exchange(
    spark, export, summary
):
    store = Store(spark, export(**SHOP_TABLES))
    periods_df = get_distinct_periods(
        spark.sql("SELECT DATE '2024-02-01' AS sales_day")
    )
    summary_df = summary(
        sales.product_sales(read_dated_lines(store)),
        read_product_names(store),
        periods=periods_df,
    )
    assert len({row.period_type for row in summary_df.collect()}) == 4
    final_plan = get_physical_plan(summary_df).partition("Initial Plan")[0]
    exchanges = re.findall(
        r"(\w*Exchange) .*hashpartitioning\(product_id#\d+L, \d+\), REPARTITION",
        final_plan,
    )
    assert sorted(exchanges) == ["Exchange", "ReusedExchange", "ReusedExchange"]


def test_export_with_many_medium_sized_files_is_copied_without_shuffle(
    spark, plans, small_tasks, tmp_path
):
    orders_df = spark.range(0, 120_000, numPartitions=12).selectExpr(
        "id % 60000 AS order_id", "string(id) AS text"
    )
    orders_df.selectExpr("order_id", "sha2(text, 256) AS ship_address").write.parquet(
        f"{tmp_path}/order_headers.parquet"
    )
    store = Store(spark, tmp_path)
    changes_df = spark.createDataFrame([(1,)], "order_id bigint")
    for _ in ("from the export", "from the store"):
        with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            store.rewrite(
                ORDER_HEADERS,
                [0],
                lambda df: df,
                lambda df: near_and_far(df, changes_df),
            )
        assert plans[-1].count("REBALANCE") == 1
    assert store.read(ORDER_HEADERS).count() == 120_000


def test_unchanged_lines_copied_per_task_do_not_grow_with_export_size(
    spark, export, small_tasks, tmp_path_factory
):
    changes_df = Store(
        spark, export(order_changes=[change(1, "LINE", "DELETE", 1000, product_id=1)])
    ).read(ORDER_CHANGES)
    max_rows_per_file = []
    for size in (24, 48):
        data_dir = tmp_path_factory.mktemp("lines")
        lines_df = spark.range(0, size, numPartitions=size).selectExpr(
            "id AS order_id", "1L AS product_id"
        )
        lines_df.write.parquet(f"{data_dir}/order_details.parquet")
        store = Store(spark, data_dir)
        with store.step():
            merge_changes(store, changes_df, [LINE], [0])
        merged_df = store.read(ORDER_DETAILS)
        assert collect_rows(merged_df, "order_id", "product_id") == collect_rows(
            lines_df, "order_id", "product_id"
        )
        max_rows_per_file.append(
            max(
                count
                for _, count in merged_df.groupBy(F.input_file_name()).count().collect()
            )
        )
    assert max_rows_per_file[0] == max_rows_per_file[1]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
