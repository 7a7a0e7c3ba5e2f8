"""Per-group operations that stay parallel under data skew, when one group holds a large share of all rows."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.staging import (
    estimate_row_count,
    fits_one_task,
    parallelism,
    get_task_count,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by key, deriving the partition count from ``row_count`` or, by default, an estimate.

    Use this before grouping by high-cardinality keys. Map-side aggregation saves little for such keys,
    and builds a hash table in each task that is as large as its input.
    """
    return df.repartition(
        get_task_count(df.sparkSession, row_count or estimate_row_count(df)), *keys
    )


def repartition_for_reuse(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Like ``repartition_by_key``, for a DataFrame that is read by several branches of one query plan.

    Spark reuses an exchange only among branches that need the same columns, so non-key columns are packed into one.
    """
    packed = df.select(*keys, F.array(_non_key_struct(df, keys)).alias("_packed"))
    return repartition_by_key(packed, keys, row_count).select(
        *keys, F.inline_outer("_packed")
    )


def with_lookup_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``lookup_df`` as the build side, so that no task sorts all rows of a hot key.

    A small table gets no hint, so Spark can broadcast it.
    """
    return lookup_df if fits_one_task(lookup_df) else lookup_df.hint("shuffle_hash")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, using a shuffle hash join with a bounded build side per task.

    Spark's default sort-merge join would sort both sides in a fixed number of tasks. Pass ``row_count`` if the size
    of ``df`` cannot be estimated from its files. A small lookup table gets no hint, so Spark can broadcast it.
    """
    if not fits_one_task(lookup_df):
        row_count = max(
            row_count or estimate_row_count(df), estimate_row_count(lookup_df)
        )
        df = repartition_by_key(df, keys, row_count)
        lookup_df = repartition_by_key(lookup_df, keys, row_count).hint("shuffle_hash")
    return df.join(lookup_df, list(keys), how)


def split_by_membership(
    df: DataFrame, other_df: DataFrame, key_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``key_expr`` occurs in ``other_df``, and the rest. Keys are broadcast, so cardinality must be bounded."""
    distinct_keys = F.broadcast(
        other_df.select(key_expr.alias("_occurring")).distinct()
    )
    join_condition = key_expr == F.col("_occurring")
    return df.join(distinct_keys, join_condition, "left_semi"), df.join(
        distinct_keys, join_condition, "left_anti"
    )


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Partial aggregation reduces each group before the shuffle."""
    return _select_row_per_group(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group."""
    return _select_row_per_group(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def argmax(value_column: str, score_column: str, where: Column | None = None) -> Column:
    """Aggregate to the value with the highest score, breaking ties by the smallest value."""
    sort_key = F.struct(
        (-F.col(score_column)).alias("score"), F.col(value_column).alias("value")
    )
    return F.min(sort_key if where is None else F.when(where, sort_key))["value"]


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join one row per group back to the group's rows, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
    An aggregate on the join key does not, because its partitioning is reused. Null-safe keys hash
    differently from plain ones, which gives the aggregate its own shuffle here.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        group_values.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_column: str,
    block_size: int,
) -> DataFrame:
    """Run a salted many-to-many join, giving each task about ``block_size`` of a group's right-side rows.

    AQE detects skew from a join's input size in bytes, so it misses row explosion in the output.
    Both sides need the group's ``size`` column; ``id_column`` distinguishes the right-side rows within a group.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    join_keys = [*keys, "_block"]
    num_partitions = parallelism(left.sparkSession)
    replicated_left = left.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).drop("size")
    salted_right = right.withColumn(
        "_block", F.pmod(F.xxhash64(id_column), num_blocks)
    ).drop("size")
    return (
        replicated_left.repartition(num_partitions, *join_keys)
        .join(
            salted_right.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .drop("_block")
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(column for column in df.columns if column not in keys))


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_chosen")).select(*keys, "_chosen.*")
