"""Order-dependent deduplication that enforces two unique keys at once.

A row is accepted unless an earlier accepted row shares one of its keys. Rejected rows never cause
conflicts, so in a chain such as (1, a), (1, b), (2, b), (2, c) each outcome depends on the previous one.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.components import connected_components
from stockwright.operators.ordering import running_count, with_window_measures
from stockwright.staging import staged

# Maximum number of rows per connected component that a task scans sequentially in one iteration.
SEQUENTIAL_SCAN_ROWS = 200_000


def deduplicate_on_either_key(
    df: DataFrame,
    position_column: str,
    keys: tuple[str, str],
    max_scan_rows: int = SEQUENTIAL_SCAN_ROWS,
) -> DataFrame:
    """Return the ``position_column`` of every accepted row. Positions must be unique; null keys never conflict.

    Each iteration accepts the rows that are first on both keys and drops the rows that conflict with them,
    which resolves even a hot key in one step. If an iteration fails to halve the pending rows, long
    dependency chains remain. The next iteration then splits them into connected components and scans up
    to ``max_scan_rows`` rows of each in order.
    """
    left_key, right_key = (
        F.coalesce(
            F.concat(F.lit("="), F.col(key).cast("string")),
            F.col(position_column).cast("string"),
        )
        for key in keys
    )
    pending = df.select(
        F.col(position_column).alias("position"),
        left_key.alias("left"),
        right_key.alias("right"),
    )
    accepted_dfs = []
    pending_count, stalled = None, False
    while pending_count is None or pending_count > max_scan_rows:
        newly_accepted = staged(
            _resolve_by_component(pending, max_scan_rows)
            if stalled
            else _filter_first_on_both_keys(pending)
        )
        accepted_dfs.append(newly_accepted)
        # Among rows with the same key pair, only the earliest can still be accepted.
        pending = staged(
            pending.join(newly_accepted, "left", "left_anti")
            .join(newly_accepted, "right", "left_anti")
            .groupBy("left", "right")
            .agg(F.min("position").alias("position"))
        )
        remaining_count = pending.count()
        pending_count, stalled = (
            remaining_count,
            pending_count is not None and 2 * remaining_count > pending_count,
        )
    if pending_count:
        accepted_dfs.append(
            _resolve_sequentially(pending.withColumn("component", F.lit(0)).coalesce(1))
        )
    return reduce(
        DataFrame.union,
        (
            accepted.select(F.col("position").alias(position_column))
            for accepted in accepted_dfs
        ),
    )


def _filter_first_on_both_keys(pending: DataFrame) -> DataFrame:
    first_by_left, first_by_right = (
        pending.groupBy(key).agg(F.min("position").alias("position"))
        for key in ("left", "right")
    )
    return first_by_left.join(first_by_right, "position")


def _resolve_by_component(pending: DataFrame, max_scan_rows: int) -> DataFrame:
    # A hash collision only merges two components into one scan, which does not affect the result.
    edges = pending.withColumns(
        {"id": F.xxhash64("left", F.lit(0)), "other": F.xxhash64("right", F.lit(1))}
    )
    component_rows = staged(
        edges.join(
            connected_components(edges.select("id", "other"), max_scan_rows), "id"
        )
    )
    leading_rows = with_window_measures(
        component_rows, ["component"], ["position"], step=running_count()
    ).filter(F.col("step") <= max_scan_rows)
    return _resolve_sequentially(leading_rows.repartition("component"))


def _resolve_sequentially(df: DataFrame) -> DataFrame:
    sorted_df = df.select(
        "component", "position", "left", "right"
    ).sortWithinPartitions("component", "position")
    return sorted_df.mapInArrow(_accept_in_order, sorted_df.schema)


def _accept_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_component = None
    used_left_keys = set()
    used_right_keys = set()
    for batch in batches:
        accepted_mask = []
        for component, left_key, right_key in zip(
            *(batch[name].to_pylist() for name in ("component", "left", "right"))
        ):
            if component != current_component:
                current_component = component
                used_left_keys = set()
                used_right_keys = set()
            accepted_mask.append(
                left_key not in used_left_keys and right_key not in used_right_keys
            )
            if accepted_mask[-1]:
                used_left_keys.add(left_key)
                used_right_keys.add(right_key)
        yield batch.filter(pa.array(accepted_mask, pa.bool_()))
