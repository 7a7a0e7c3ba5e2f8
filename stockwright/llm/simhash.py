"""Near-duplicate detection using SimHash fingerprints and Burkhard-Keller trees (BK-trees).

Fingerprints within Hamming distance r differ in at most r blocks, however the bits are split into blocks (Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Each combination of blocks assigns a
fingerprint to one bucket, so only the trees of its own buckets are searched. Identical fingerprints are searched once.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockwright.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    concat_ranges,
    find_label_runs,
)
from stockwright.llm.bk_forest import Forest
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    map_batches,
    deduplicate_by_key,
    temp_column_name,
    row_key,
    sanitized_text,
    with_struct_fields,
    materialize_and_free_shuffle,
)
from stockwright.llm.words import NOT_SPACE
from stockwright.operators.components import connected_components
from stockwright.operators.groups import join_group_values
from stockwright.staging import parallelism

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# Use more blocks when the expected number of unrelated fingerprints per bucket exceeds this.
_TARGET_COLLISIONS_PER_BUCKET = 32
_SHARD_NODES = 20_000

_FOREST_SCHEMA = "shard bigint, part bigint, nodes bigint, fingerprints array<bigint>, buckets array<bigint>, parents array<bigint>"


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add the SimHash ``fingerprint`` of each text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each sequence of ``shingle`` words, or the whole text
    if it is shorter, is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of
    the hashes. Text with no words, including null, has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("shingle must be at least 1.")
    return with_struct_fields(
        docs,
        make_batch_udf(partial(_compute_fingerprints, shingle), "fingerprint bigint")(
            sanitized_text()
        ),
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, dropping all other columns.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, so all texts with no words
    are duplicates. ``component_id`` is the minimum ID in the connected component, or null if all its IDs are null.
    """
    fingerprinted = materialize_and_free_shuffle(
        fingerprints(docs.select("doc_id", "text"), shingle).drop("text")
    )
    min_labels = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("label")
    )
    labeled = join_group_values(
        fingerprinted, propagate_min_labels(min_labels, radius), ["fingerprint"]
    )
    return labeled.select("doc_id", "fingerprint", F.col("label").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the minimum ``doc_id``, unchanged, from each ``find_near_duplicates`` component.

    Null IDs sort last. Ties are broken by a digest of the text, and among duplicate rows an arbitrary one is kept.
    """
    key_col = temp_column_name()
    fingerprinted = fingerprints(
        docs.select("doc_id", "text", row_key().alias("key")), shingle
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    min_labels = materialize_and_free_shuffle(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("label"))
    )
    canonical_keys = (
        propagate_min_labels(min_labels, radius)
        .select(F.col("label.key").alias(key_col))
        .distinct()
    )
    return (
        deduplicate_by_key(docs.withColumn(key_col, row_key()), key_col)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def propagate_min_labels(
    labeled: DataFrame,
    radius: int,
    *,
    tree_nodes: int = 20_000,
    broadcast_nodes: int = 100_000,
) -> DataFrame:
    """Assign each distinct ``(fingerprint, label)`` row the minimum label in its connected component.

    Fingerprints are connected if they are within Hamming distance ``radius``. The other parameters only affect
    performance. Each bucket is split into trees of about ``tree_nodes`` nodes. The trees are broadcast if they have
    at most ``broadcast_nodes`` nodes in total; otherwise each is shuffled to the tasks that search it.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63.")
    labeled = materialize_and_free_shuffle(labeled)
    forests = _build_forests(labeled.select("fingerprint"), radius, tree_nodes)
    edges = materialize_and_free_shuffle(
        _find_neighbor_edges(forests, radius, broadcast_nodes)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    min_labels = (
        labeled.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("label").alias("smallest"))
    )
    return labeled.join(
        join_group_values(components, min_labels, ["component"]), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("smallest", "label").alias("label"))


def bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one."""
    required_bits = math.log2(max(num_fingerprints / _TARGET_COLLISIONS_PER_BUCKET, 1))
    blocks_per_mask = max(1, math.ceil(radius * required_bits / (64 - required_bits)))
    blocks = [
        sum(1 << bit for bit in range(i, 64, radius + blocks_per_mask))
        for i in range(radius + blocks_per_mask)
    ]
    return [
        (sum(mask_blocks) + 2**63) % 2**64 - 2**63
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _build_forests(
    fingerprints_df: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Build a forest per ``(shard, part)``. Small buckets share a shard; a large one gets its own, split into parts."""
    num_fingerprints = fingerprints_df.count()
    masks = bucket_masks(radius, num_fingerprints)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints_df.withColumn("bucket", F.explode(F.array(*buckets)))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    num_shards = max(
        parallelism(fingerprints_df.sparkSession),
        num_fingerprints * len(masks) // _SHARD_NODES,
    )
    num_parts = F.ceil(F.col("size") / tree_nodes)
    shard = F.when(num_parts > 1, F.col("bucket").bitwiseOR(-(2**63))).otherwise(
        F.pmod("bucket", F.lit(num_shards))
    )
    sharded = join_group_values(entries, bucket_sizes.hint("merge"), ["bucket"]).select(
        shard.alias("shard"),
        F.pmod(F.xxhash64("fingerprint"), num_parts).alias("part"),
        "fingerprint",
        "bucket",
    )

    def build_forest(group: pa.Table) -> pa.Table:
        forest = Forest.grow(
            group["fingerprint"].to_numpy(), group["bucket"].to_numpy()
        )
        arrays = {name: [values] for name, values in vars(forest).items()}
        return pa.table(
            {
                "shard": group["shard"][:1],
                "part": group["part"][:1],
                "nodes": [len(group)],
                **arrays,
            }
        )

    return materialize_and_free_shuffle(
        sharded.groupBy("shard", "part").applyInArrow(build_forest, _FOREST_SCHEMA)
    )


def _find_neighbor_edges(
    forests: DataFrame, radius: int, broadcast_nodes: int
) -> DataFrame:
    """Find edges by probing each part's fingerprints against its own forest and those of later parts in its shard."""

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                probes, buckets, *forest_arrays = (
                    value.values.to_numpy() for value in row
                )
                yield dict(
                    zip(
                        "ab",
                        Forest(*forest_arrays).spanning_links(probes, buckets, radius),
                    )
                )

    total_nodes, num_forests, max_part = forests.agg(
        F.sum("nodes"), F.count("*"), F.max("part")
    ).first()
    probes = forests.selectExpr(
        "shard",
        "part AS probe_part",
        "fingerprints AS probes",
        "buckets AS probe_buckets",
    )
    trees = (
        F.broadcast(forests)
        if (total_nodes or 0) <= broadcast_nodes
        else forests.hint("merge")
    )
    pairs = probes.join(trees, "shard").filter("probe_part <= part")
    if max_part:
        pairs = pairs.repartition(
            max(num_forests, parallelism(forests.sparkSession)),
            "shard",
            "probe_part",
            "part",
        )
    pairs = pairs.select(
        "probes", "probe_buckets", "fingerprints", "buckets", "parents"
    )
    return map_batches(pairs, search_forests, "a bigint, b bigint")


def _compute_fingerprints(shingle: int, texts: pa.Array) -> ColumnBatch:
    data, bounds = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_label_runs(NOT_SPACE.take(data), bounds)
    word_bounds = np.searchsorted(starts, bounds)

    # Normalize to one space after every word, so that each shingle is a contiguous slice.
    word_offsets = sizes_to_bounds(ends - starts + 1)
    normalized = data.take(concat_ranges(starts, ends - starts + 1), mode="clip")
    normalized[word_offsets[1:] - 1] = ord(" ")
    buffer = normalized.tobytes()

    widths = np.minimum(np.diff(word_bounds), shingle)
    counts = np.diff(word_bounds) - np.maximum(widths - 1, 0)
    first_words = concat_ranges(word_bounds[:-1], counts)
    spans = zip(
        word_offsets[first_words].tolist(),
        (word_offsets[first_words + np.repeat(widths, counts)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans], "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes[:, None].view(np.uint8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > counts[:, None], axis=1, bitorder="little"
        ).view("<i8")[:, 0]
    }
