import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stockwright.llm import queries
from stockwright.llm.bk_forest import Forest, hamming_distance
from stockwright.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    propagate_min_labels,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, radius):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = hamming_distance(values[:, None], values) <= radius
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def generate_random_walks(rng, n_walks, n_steps):
    fingerprints = set()
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4]))
            )
            fingerprints.add(value - 2**63)
    return rng.sample(sorted(fingerprints), len(fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_forest_search_returns_exact_neighbors_within_bucket(radius):
    fingerprints = np.array(generate_random_walks(random.Random(1), 5, 200))
    buckets = fingerprints % 3
    match_batches = Forest.grow(fingerprints[buckets > 0], buckets[buckets > 0]).search(
        fingerprints, buckets, radius
    )
    expected = (
        hamming_distance(fingerprints[:, None], fingerprints[buckets > 0]) <= radius
    ) & (buckets[:, None] == buckets[buckets > 0])
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(expected))
    )


@pytest.mark.parametrize(
    "count, tables", [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_bucket_masks_scale_with_corpus_size_without_missing_pairs(count, tables):
    rng = random.Random(2)
    masks = bucket_masks(3, count)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3000)
    ]
    assert len(masks) == tables and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


@pytest.mark.parametrize("options", [{}, {"tree_nodes": 2, "broadcast_nodes": 0}])
def test_labels_propagate_transitively_with_broadcast_or_partitioned_trees(
    spark, options
):
    fingerprints = generate_random_walks(random.Random(3), 10, 60)
    labeled_df = spark.createDataFrame(
        zip(fingerprints, range(len(fingerprints))), "fingerprint bigint, label bigint"
    )
    assert dict(propagate_min_labels(labeled_df, 3, **options).collect()) == dict(
        zip(fingerprints, find_connected_components(fingerprints, 3))
    )


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A \n b\tC  D ",
        "a b",
        "É",
        "é",
        generate_text(random.Random(4), 300_000),
    ]
    fingerprints = list(map(fingerprint, texts))
    rows = collect_sorted_by_id(find_near_duplicates(create_documents_df(spark, texts)))
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, find_connected_components(fingerprints, 3))
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    first, second, third = (generate_text(random.Random(seed), 50) for seed in range(3))
    docs = create_documents_df(
        spark,
        [first, first, first, second, second, third, None, ""],
        [None, 5, 4, 4, 4, None, 9, 8],
    )
    assert collect_row_counts(drop_near_duplicates(docs), "*") == {
        (4, first): 1,
        (4, second): 1,
        (None, third): 1,
        (8, ""): 1,
    }


def test_simhash_near_dedup_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = list(map(fingerprint, corpus["text"]))
    expected = [
        (f"{value:016x}", corpus["doc_id"][root_index])
        for value, root_index in zip(
            fingerprints, find_connected_components(fingerprints, 3)
        )
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.simhash_near_dedup(spark, corpus_dir))
    ] == expected
