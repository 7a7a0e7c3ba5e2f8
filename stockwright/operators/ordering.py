"""Skew-resistant row numbers, ranks, running totals and lag/lead over window partitions of any size.

Spark processes each window partition in a single task, which fails for a global ordering or a
hot key. This module uses a sample to range-partition the rows into slices of about equal size, by key
and then by order, so a hot key spans many slices. Windows are evaluated within each slice, after a
single shuffle. State from other slices comes from a carry-over table. It needs only a few rows per
slice, because only a slice's first and last groups can cross a slice boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.functions.planning import optimization_barrier, row_index_in_partition
from stockwright.operators.groups import join_group_values
from stockwright.staging import materialize, get_shuffle_partitions, get_task_count

MIN_SLICE_ROWS = 100_000
SAMPLE_ROWS_PER_SLICE = 100

_KEY = "_sort_key"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, split into a slice-local part and a part carried over between slices."""

    inside: Callable[[WindowSpec], Column]
    of_slice: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row. Nulls count as zero."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        of_slice=F.sum(value),
        carried=lambda total, slices: F.sum(total).over(_cumulative_frame(slices, -1)),
        combine=lambda local, carry_over: F.coalesce(local, F.lit(0))
        + F.coalesce(carry_over, F.lit(0)),
    )


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def last_non_null(value: Column, include_own: bool = True) -> WindowMeasure:
    """Return a measure for the last non-null value so far, including the current row if ``include_own`` is set."""
    return WindowMeasure(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0 if include_own else -1)
        ),
        of_slice=F.max_by(value, F.when(value.isNotNull(), F.col(_KEY))),
        carried=lambda last, slices: F.last(last, ignorenulls=True).over(
            _cumulative_frame(slices, -1)
        ),
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's value. ``value`` may be null only in a group's last row."""
    return WindowMeasure(
        inside=lambda window: F.lag(value).over(window),
        of_slice=F.max_by(value, _KEY),
        carried=lambda last, slices: F.lag(last).over(slices),
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value. ``value`` may be null only in a group's first row."""
    return WindowMeasure(
        inside=lambda window: F.lead(value).over(window),
        of_slice=F.min_by(value, _KEY),
        carried=lambda first, slices: F.lead(first).over(slices),
    )


def with_window_measures(
    staged_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    onto: DataFrame | None = None,
    slices: "Slices | None" = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and sorted by ascending ``order``, nulls first.

    With no keys, all rows form one group. ``staged_df`` is read several times, so it should be a written
    table. ``onto`` may supply the same rows with extra columns, such as the output of an earlier call, and
    ``slices`` may supply precomputed bounds for this sort order.
    """
    slices = slices or Slices.of(staged_df, keys, order)[0]
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_over = (
        slices.at_edges(slices.locate(staged_df))
        .groupBy(_SLICE, *keys)
        .agg(
            *(
                m.carried(m.of_slice, cross_slice_window).alias(f"_carried_{name}")
                for name, m in measures.items()
            )
        )
    )
    local_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    target_df = staged_df if onto is None else onto
    windowed = slices.shuffle(slices.locate(target_df)).withColumns(
        {name: m.inside(local_window) for name, m in measures.items()}
    )
    return join_group_values(
        windowed, F.broadcast(carry_over), [_SLICE, *keys], "left"
    ).select(
        *target_df.columns,
        *(
            m.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def rank(
    staged_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    onto: DataFrame | None = None,
    slices: "Slices | None" = None,
) -> DataFrame:
    """Add each row's rank in its group: one plus the number of rows with a lower ``value``.

    The result is sorted by keys and rank. See ``with_window_measures`` for ``staged_df``, ``onto`` and ``slices``.

    A value frequent enough to be a slice bound is salted across all slices that start with it. It forms its
    own tier, while every other tier is the interior of one slice. A row's rank is therefore its local rank
    within its tier and slice, plus the row count of all preceding tiers.
    """
    slices = slices or Slices.of(staged_df, keys, [value])[0]

    def assign_tiers(df: DataFrame) -> DataFrame:
        sliced_df = slices.locate(
            slices.locate(df, "_last"), _SLICE, before_equal_bounds=True
        )
        return sliced_df.withColumn("_tier", F.col(_SLICE) + F.col("_last"))

    preceding_tiers = _cumulative_frame(Window.partitionBy(*keys).orderBy("_tier"), -1)
    tier_offsets = (
        slices.at_edges(assign_tiers(staged_df))
        .groupBy("_tier", *keys)
        .agg(F.sum(F.count("*")).over(preceding_tiers).alias("_earlier"))
    )
    target_df = staged_df if onto is None else onto
    salted_slice = F.col(_SLICE) + F.pmod(
        F.hash(*staged_df.columns), F.col("_last") - F.col(_SLICE) + 1
    )
    local_window = Window.partitionBy(*keys, _SLICE, "_tier").orderBy(value)
    ranked = slices.shuffle(
        assign_tiers(target_df).withColumn(_SLICE, salted_slice)
    ).withColumn(name, F.rank().over(local_window))
    return join_group_values(
        ranked, F.broadcast(tier_offsets), ["_tier", *keys], "left"
    ).select(
        *target_df.columns, (F.col(name) + F.coalesce("_earlier", F.lit(0))).alias(name)
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result is materialized, so it is cheap to reuse.

    No window is needed: after a range sort, a row's number is its index within its partition plus the
    sizes of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), name: row_index_in_partition()}
        )
    )
    partition_sizes = dict(indexed_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]"
    )
    return indexed_df.withColumn(name, partition_offset + F.col(name)).drop(_SLICE)


@dataclass(frozen=True)
class Slices:
    """Range partition bounds for a sort order. Sampling affects only slice balance, never the result."""

    count: int
    key: Column
    bounds: Column

    @classmethod
    def of(
        cls, staged_df: DataFrame, keys: Sequence[str], *orders: Sequence[Column | str]
    ) -> list["Slices"]:
        """Compute slice bounds for each sort order, from a single count and a single sample.

        There is one slice per core, or up to one per shuffle partition if there are enough rows. More
        slices are used if they would otherwise be too large for a task.
        """
        spark = staged_df.sparkSession
        row_count = max(staged_df.count(), 1)
        num_slices = max(
            get_task_count(spark, row_count),
            min(get_shuffle_partitions(spark), row_count // MIN_SLICE_ROWS),
        )
        sample = staged_df.sample(
            min(1.0, SAMPLE_ROWS_PER_SLICE * num_slices / row_count), seed=0
        )
        group_key = F.struct(F.lit(0), *keys).alias("group")
        sort_keys = {
            f"keys_{n}": F.struct(group_key, F.struct(*order).alias("order"))
            for n, order in enumerate(orders)
        }
        sorted_sample = sample.agg(
            *(
                F.sort_array(F.collect_list(key)).alias(name)
                for name, key in sort_keys.items()
            )
        )
        bounds_template = "filter({0}, (key, index) -> (index + 1) % (size({0}) DIV {1} + 1) = 0) AS {0}"
        bounds = materialize(
            sorted_sample.selectExpr(
                *(bounds_template.format(name, num_slices) for name in sort_keys)
            )
        )
        # A scalar subquery ships the bounds to each task as one binary block. A literal would ship them as
        # objects, and deserializing thousands of those takes longer than processing the task's rows.
        return [
            cls(num_slices, key, bounds.select(name).scalar())
            for name, key in sort_keys.items()
        ]

    def locate(
        self, df: DataFrame, name: str = _SLICE, before_equal_bounds: bool = False
    ) -> DataFrame:
        """Add each row's slice id, found by binary search over the bounds."""
        df = df.withColumns({_KEY: self.key, name: F.lit(0)})
        slice_id, sort_key = F.col(name), F.col(_KEY)
        for power in reversed(range((self.count - 1).bit_length())):
            bound = F.get(self.bounds, slice_id + (2**power - 1))
            is_past_bound = (
                bound < sort_key if before_equal_bounds else bound <= sort_key
            )
            df = df.withColumn(
                name, F.when(is_past_bound, slice_id + 2**power).otherwise(slice_id)
            )
        return df.withColumn(name, optimization_barrier(slice_id))

    def at_edges(self, sliced_df: DataFrame) -> DataFrame:
        """Keep the rows whose group key matches that of their slice's lower or upper bound."""
        lower, upper = (
            F.get(self.bounds, F.col(_SLICE) - offset)["group"] for offset in (1, 0)
        )
        return sliced_df.filter(
            (lower == F.col(_KEY)["group"]) | (upper == F.col(_KEY)["group"])
        )

    def shuffle(self, sliced_df: DataFrame) -> DataFrame:
        return sliced_df.drop(_KEY).repartitionById(self.count, _SLICE)


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
