"""Test hierarchies, cycles, connected components and two-key deduplication against sequential reference results."""

import random
from collections import Counter

import pytest

from stockwright.operators import hierarchy
from stockwright.operators.components import connected_components, group_by_shared_keys
from stockwright.operators.uniqueness import deduplicate_on_either_key
from tests.support import collect_rows


@pytest.fixture(scope="module")
def parents():
    """Build a parent map with a deep chain, an orphaned chain, cycles of length 1, 4 and 21, and random branches."""
    rng = random.Random(3)
    parent_by_node = {node: node - 1 for node in range(1, 70)} | {
        0: None,
        100: 999,
        101: 100,
        110: 110,
    }
    for first_id, size in ((120, 4), (130, 21)):
        cycle = rng.sample(range(first_id, first_id + size), size)
        parent_by_node |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    for node in range(200, 320):
        parent_by_node[node] = rng.choice(list(parent_by_node))
    return parent_by_node


def trace_ancestors(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, "OK" if node is None else "RING" if node in parents else "BROKEN"


def test_resolves_root_and_depth_of_each_node(spark, parents):
    expected = []
    for node in sorted(parents):
        path, status = trace_ancestors(parents, node)
        expected.append(
            (node, status, None, None)
            if status == "RING"
            else (node, status, path[-1], len(path) - 1)
        )
    nodes_df = spark.createDataFrame(parents.items(), "id bigint, parent bigint")
    assert collect_rows(hierarchy.resolve_roots(nodes_df)) == expected


def test_subtree_sums_count_each_node_once(spark, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(trace_ancestors(parents, node)[0], node + 1))
    nodes_df = spark.createDataFrame(
        parents.items(), "id bigint, parent bigint"
    ).selectExpr("*", "id + 1 AS value")
    assert collect_rows(hierarchy.sum_subtrees(nodes_df, ["value"])) == sorted(
        totals.items()
    )


@pytest.mark.parametrize("block_edges", [1, 1000])
def test_groups_span_long_chains_and_hot_keys(spark, block_edges):
    ids = random.Random(4).sample(range(-200, 200), 400)
    chain_ids = ids[:150]
    hot_key_ids = ids[150:390]
    isolated_ids = ids[390:]
    node_keys = [
        (node, f"link {index + step}")
        for index, node in enumerate(chain_ids)
        for step in (0, 1)
    ]
    node_keys += [(node, "shared") for node in hot_key_ids] + [
        (isolated_ids[0], "unshared")
    ]
    result_df = group_by_shared_keys(
        spark.range(-200, 200),
        spark.createDataFrame(node_keys, "id bigint, key string"),
        block_edges,
    )
    groups = [chain_ids, hot_key_ids, *([node] for node in isolated_ids)]
    assert collect_rows(result_df) == sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_connected_components_handles_self_loops_and_duplicate_edges(spark):
    edges_df = spark.createDataFrame(
        [(1, 1), (2, 3), (3, 2), (2, 3), (-(2**63), 2**63 - 1)], "a bigint, b bigint"
    )
    labels = dict(connected_components(edges_df, block_edges=2).collect())
    for members in ({1}, {2, 3}, {-(2**63), 2**63 - 1}):
        (label,) = {labels.pop(node) for node in members}
        assert label in members
    assert not labels and connected_components(edges_df.limit(0)).collect() == []


def test_long_chain_across_partitions_is_one_component(spark):
    edges_df = spark.range(30_000).selectExpr("id", "id + 1").repartition(7, "id")
    labels_df = connected_components(edges_df, block_edges=2_000)
    assert [size for _, size in labels_df.groupBy("component").count().collect()] == [
        30_001
    ]


@pytest.mark.parametrize("walk_rows", [60, 10_000])
def test_deduplication_ignores_keys_of_rejected_rows(spark, walk_rows):
    rng = random.Random(5)
    chained_keys = [
        (base + index // 2, f"{base} {(index + 1) // 2}")
        for index in range(100)
        for base in (1000, 2000)
    ]
    skewed_keys = [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.choice([None, "hot", str(rng.randrange(40))]),
        )
        for _ in range(200)
    ]
    rows = [
        (position, *keys) for position, keys in enumerate(skewed_keys + chained_keys)
    ]

    expected, seen_ids, seen_emails = [], set(), set()
    for position, key, email in rows:
        if key not in seen_ids and (email is None or email not in seen_emails):
            expected.append((position,))
            seen_ids.add(key)
            seen_emails.add(email)
    df = spark.createDataFrame(rows, "place bigint, id bigint, email string")
    assert (
        collect_rows(deduplicate_on_either_key(df, "place", ("id", "email"), walk_rows))
        == expected
    )
