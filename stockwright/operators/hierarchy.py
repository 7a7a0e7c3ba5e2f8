"""Operations on trees of any depth, given as ``(id, parent)`` rows that may have cycles or missing parents.

These use pointer jumping: every iteration doubles the distance that each row's pointer covers, so the number
of iterations is logarithmic in the depth, and the transitive closure is never materialised.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.constraints import with_parent_exists
from stockwright.operators.groups import join_group_values
from stockwright.staging import staged


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node's root and depth, returning ``(id, chain, top_id, depth)``.

    ``chain`` is ``OK`` if the root has no parent, ``BROKEN`` if its parent is missing, and ``RING``
    if the path leads into a cycle, in which case ``top_id`` and ``depth`` are null.
    """
    parent_exists = F.col("found")
    state = staged(
        with_parent_exists(nodes, "parent", nodes.select("id"), "found").select(
            "id",
            F.when(F.col("parent").isNull(), "OK")
            .when(~parent_exists, "BROKEN")
            .alias("chain"),
            F.when(parent_exists, F.col("parent"))
            .otherwise(F.col("id"))
            .alias("top_id"),
            parent_exists.cast("int").alias("depth"),
        )
    )
    resolved_dfs = []
    previous_count = None
    while True:
        resolved_dfs.append(state.filter("chain IS NOT NULL"))
        unresolved = state.filter("chain IS NULL")
        unresolved_count = unresolved.count()
        # Each iteration resolves the next range of depths. If that range is empty, all remaining nodes lead into cycles.
        if unresolved_count in (0, previous_count):
            break
        previous_count = unresolved_count
        ancestors = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
            "top_id", "next_chain", "next_top", "further"
        )
        state = staged(
            unresolved.join(ancestors, "top_id").selectExpr(
                "id",
                "next_chain AS chain",
                "next_top AS top_id",
                "depth + further AS depth",
            )
        )
    return reduce(
        DataFrame.union,
        [*resolved_dfs, unresolved.selectExpr("id", "'RING'", "NULL", "NULL")],
    )


def find_cycle_members(nodes: DataFrame) -> DataFrame:
    """Return ``(id, ring_id)`` for the nodes on a cycle, where ``ring_id`` is the smallest id in the cycle.

    A node is pruned once its pointer's target is missing or no pointer targets it. When no more nodes are
    pruned, the pointers form a permutation of the remaining nodes, so all of them are on cycles.
    """
    state = nodes.filter("parent IS NOT NULL").selectExpr(
        "id", "parent AS ahead", "id AS ring_id"
    )
    previous_count = None
    while True:
        ancestors = state.selectExpr(
            "id AS ahead", "ahead AS next_ahead", "ring_id AS lowest_ahead"
        )
        referenced_nodes = state.join(
            state.selectExpr("ahead AS id").distinct(), "id", "left_semi"
        )
        state = staged(
            referenced_nodes.join(ancestors, "ahead").selectExpr(
                "id",
                "next_ahead AS ahead",
                "least(ring_id, lowest_ahead) AS ring_id",
                "lowest_ahead < ring_id AS fell",
            )
        )
        remaining_count, updated_count = state.agg(
            F.count("*"), F.count_if("fell")
        ).first()
        if remaining_count in (0, previous_count) and not updated_count:
            return state.select("id", "ring_id")
        previous_count = remaining_count


def sum_subtrees(nodes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return ``id`` and ``value_columns``, each summed over the node and all its descendants.

    Cycle edges are removed, which makes each cycle member the root of an ordinary tree. Since every member
    of a cycle is reachable from every other, they all receive the combined total of those trees.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_columns]
    cycle_members = find_cycle_members(nodes)
    state = staged(
        nodes.join(cycle_members, "id", "left").select(
            "id",
            F.when(F.col("ring_id").isNull(), F.col("parent")).alias("ahead"),
            *value_columns,
        )
    )
    # Invariant: when pointers span n levels, each row holds the sums of the top n levels of its subtree.
    while not (active_nodes := state.filter("ahead IS NOT NULL")).isEmpty():
        ancestors = active_nodes.selectExpr("id AS ahead", "ahead AS next_ahead")
        next_pointers = active_nodes.join(ancestors, "ahead").selectExpr(
            "id", "next_ahead AS ahead"
        )
        state = staged(
            state.select("id", *value_columns)
            .union(active_nodes.select("ahead", *value_columns))
            .unionByName(next_pointers, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max("ahead").alias("ahead"), *sum_exprs)
        )
    totals = state.join(nodes, "id", "left_semi").select("id", *value_columns)
    cycle_totals = totals.join(cycle_members, "id").groupBy("ring_id").agg(*sum_exprs)
    return totals.join(cycle_members, "id", "left_anti").union(
        join_group_values(cycle_members, cycle_totals, ["ring_id"]).select(
            "id", *value_columns
        )
    )
