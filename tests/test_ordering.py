"""Tests that the sliced window operators match native window functions and distribute skewed keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwright.operators import ordering
from stockwright.operators.groups import join_group_values
from tests.support import collect_rows, settings


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows share a key, some keys are null, and ``sparse`` is null for entire slices."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 7 > 0 THEN id % 11 END AS key",
        "id * 37 % 601 AS time",
        "CAST(id % 13 - 4 AS DECIMAL(15, 3)) AS value",
        "if(id % 97 = 0, id, NULL) AS sparse",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("slices", [3, 40])
def test_window_measures_match_native_window_functions(spark, rows, keys, slices):
    value, sparse = F.col("value"), F.col("sparse")
    window = Window.partitionBy(*keys).orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    measure_pairs = {
        "total": (ordering.running_sum(value), F.sum(value).over(window)),
        "number": (ordering.running_count(), F.row_number().over(window)),
        "known": (ordering.last_non_null(sparse), F.last(sparse, True).over(window)),
        "known_before": (
            ordering.last_non_null(sparse, include_own=False),
            F.last(sparse, True).over(preceding_window),
        ),
        "behind": (ordering.lag_value(value), F.lag(value).over(window)),
        "ahead": (ordering.lead_value(value), F.lead(value).over(window)),
    }
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        actual = collect_rows(
            ordering.with_window_measures(
                rows,
                keys,
                ["time"],
                **{name: pair[0] for name, pair in measure_pairs.items()},
            )
        )
    assert actual == collect_rows(
        rows.withColumns({name: pair[1] for name, pair in measure_pairs.items()})
    )


def test_window_measures_distribute_skewed_key_across_partitions(spark):
    single_key_df = spark.range(20_000).withColumn("key", F.lit(1))
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        numbered_df = ordering.with_window_measures(
            single_key_df, ["key"], ["id"], number=ordering.running_count()
        )
        partition_sizes = (
            numbered_df.filter("number = id + 1")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == 20_000
    assert max(size for _, size in partition_sizes) < 20_000 / 8


@pytest.mark.parametrize("count", [0, 2, 500])
def test_rows_are_numbered_without_gaps(spark, count):
    numbered_df = ordering.with_row_numbers(
        spark.range(count), [F.desc("id")], "number"
    )
    assert collect_rows(numbered_df) == [
        (index, count - index) for index in range(count)
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("slices", [3, 40])
def test_ties_share_a_rank_and_output_is_sorted(spark, rows, keys, slices):
    value = F.when(F.col("time") % 3 == 0, 100).otherwise(-F.col("time") % 150)
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        ranked_df = ordering.rank(rows, keys, value, "rank")
    assert collect_rows(ranked_df) == collect_rows(
        rows.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(value)))
    )
    assert [
        (*(row[key] for key in keys), row["rank"]) for row in ranked_df.collect()
    ] == collect_rows(ranked_df, *keys, "rank")


def test_rank_distributes_skewed_value_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        ranked_df = ordering.rank(
            spark.range(20_000), [], F.greatest("id", F.lit(10_000)), "rank"
        )
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 20_000 / 8
    )


def test_join_group_values_allows_aqe_skew_join(spark):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 1000, 7)) AS key"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_group_values(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
