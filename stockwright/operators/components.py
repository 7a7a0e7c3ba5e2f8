"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Before each shuffle,
every task runs union-find on its local edges, one block at a time. Graphs of all sizes use the same code path.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.groups import join_group_values
from stockwright.staging import staged

# Approximate number of edges per union-find block, which bounds each task's memory use.
BLOCK_EDGES = 200_000


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``(id, component)`` for every endpoint of the ``(a, b)`` edges. The component label is a member's id.

    In each iteration, every node merges into the lowest-hash node it is connected to in any block, which may be
    itself. This shrinks the graph by a constant factor regardless of its shape, even for long chains.
    """
    leader_mappings = []
    for salt in map(F.lit, count()):
        hashed_edges = edges.toDF("a", "b").withColumns(
            {f"{endpoint}_hash": F.xxhash64(endpoint, salt) for endpoint in "ab"}
        )
        star_edges = staged(
            hashed_edges.mapInArrow(
                partial(_build_star_edges, block_edges), "id bigint, hub bigint"
            )
        )
        leaders = staged(
            star_edges.groupBy("id").agg(
                F.min_by("hub", F.xxhash64("hub", salt)).alias("leader"),
                (F.min("hub") != F.max("hub")).alias("contested"),
            )
        )
        leader_mappings.append(leaders.select("id", "leader"))
        if leaders.filter("contested").isEmpty():
            break
        edges = _contract_edges(star_edges, leader_mappings[-1])
    labels = leader_mappings.pop().toDF("id", "component")
    for leaders in reversed(leader_mappings):
        labelled = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = staged(
            labelled.select("id", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def group_by_shared_keys(
    ids: DataFrame, id_key_pairs: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Group ``ids`` that are transitively connected by shared keys in ``(id, key)`` rows.

    Returns ``(id, group_id, group_size)``, where ``group_id`` is the smallest id in the group. Each id is linked
    only to the smallest id with the same key, so a key shared by n ids produces O(n) edges instead of O(n^2).
    """
    hubs = (
        id_key_pairs.groupBy("key")
        .agg(F.min("id").alias("hub"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    labels = connected_components(
        join_group_values(id_key_pairs, hubs, ["key"])
        .filter("id <> hub")
        .select("id", "hub"),
        block_edges,
    )
    groups = labels.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return ids.join(
        join_group_values(labels, groups, ["component"]), "id", "left"
    ).select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps every element directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(star_edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the edges between leaders. Each star is reduced to its distinct leaders before the join on hub, to limit skew."""
    leader_hub_edges = (
        star_edges.join(leaders.toDF("id", "a"), "id").select("a", "hub").distinct()
    )
    leader_edges = leader_hub_edges.join(leaders.toDF("hub", "b"), "hub").filter(
        "a <> b"
    )
    return leader_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _build_star_edges(
    block_edges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link every node in a block to the lowest-hash node reachable through that block's edges."""
    for block in _iter_blocks(batches, block_edges):
        ids, first_indices, endpoint_indices = np.unique(
            np.append(block["a"], block["b"]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.append(block["a_hash"], block["b_hash"])[first_indices], kind="stable"
        )
        hub_indices = union_sets(
            np.arange(len(ids)),
            *np.argsort(hash_order)[endpoint_indices].reshape(2, -1),
        )
        ids = ids[hash_order].astype(np.int64)
        yield pa.record_batch({"id": ids, "hub": ids[hub_indices]})


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), block_size):
            buffer.append(batch.slice(start, block_size))
            if sum(map(len, buffer)) >= block_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
