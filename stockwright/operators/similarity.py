"""Find near-duplicate names by the Jaccard similarity of their character trigrams.

Candidate pairs come from MinHash LSH banding (Broder 1997) and are then scored exactly, so there are
no false positives and a pair right at the threshold is missed with a small, known probability.
Many names sharing a long substring produce oversized buckets. These are split by prefix filtering
(Chaudhuri, Ganti and Kaushik 2006), with no loss of recall.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.planning import optimization_barrier
from stockwright.operators.groups import join_group_values, salted_join
from stockwright.staging import parallelism, staged

LARGE_BUCKET_THRESHOLD = 64
MISS_PROBABILITY = 0.002


def find_similar_pairs(
    names: DataFrame, threshold: float, large_bucket_size: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return ``(name_a, name_b, similarity)`` for pairs of distinct ``name`` values that meet the threshold."""
    if not 0 < threshold < 1:
        raise ValueError("The similarity threshold must lie between 0 and 1.")
    distinct_names = (
        names.filter(F.length("name") >= 3)
        .distinct()
        .repartition(parallelism(names.sparkSession))
    )
    names = staged(
        distinct_names.select(
            F.xxhash64("name").alias("id"),
            "name",
            _encode_trigrams("name").alias("pieces"),
        )
    )
    buckets = names.select("id", "pieces").mapInArrow(
        partial(_assign_lsh_buckets, threshold), "id bigint, bucket bigint"
    )
    entries = staged(_drop_singleton_buckets(staged(buckets)))
    large_buckets = entries.filter(F.col("size") > large_bucket_size)
    if not large_buckets.isEmpty():
        sub_buckets = large_buckets.join(
            _select_prefix_trigrams(
                names.join(large_buckets, "id", "left_semi"), threshold
            ),
            "id",
        )
        sub_buckets = staged(
            sub_buckets.select("id", F.xxhash64("bucket", "piece").alias("bucket"))
        )
        entries = entries.filter(F.col("size") <= large_bucket_size).unionByName(
            staged(_drop_singleton_buckets(sub_buckets))
        )

    candidates = (
        salted_join(
            entries,
            entries.withColumnRenamed("id", "other_id"),
            ["bucket"],
            "other_id",
            large_bucket_size,
        )
        .filter("id < other_id")
        .select("id", "other_id")
        .distinct()
    )
    intersection_size = F.size(F.array_intersect("pieces", "other_pieces"))
    return (
        candidates.join(names, "id")
        .join(names.toDF("other_id", "other_name", "other_pieces"), "other_id")
        .withColumn("in_both", optimization_barrier(intersection_size))
        .select(
            F.least("name", "other_name").alias("name_a"),
            F.greatest("name", "other_name").alias("name_b"),
            F.expr("in_both / (size(pieces) + size(other_pieces) - in_both)").alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _encode_trigrams(column: str) -> Column:
    """Return the distinct code point trigrams, each packed losslessly into a bigint."""
    trigrams = f"regexp_extract_all({column}, '(?s)(?=(...)).')"
    packed = "(bigint(ascii(run)) << 42) + (bigint(ascii(substr(run, 2))) << 21) + ascii(substr(run, 3))"
    return F.expr(f"array_distinct(transform({trigrams}, run -> {packed}))")


def _assign_lsh_buckets(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each name one LSH bucket per band.

    Bands are sized so that a pair at the threshold collides in a given band with a probability of about 0.2.
    """
    rows_per_band = max(1, math.floor(math.log(0.2) / math.log(threshold)))
    num_bands = math.ceil(
        math.log(MISS_PROBABILITY) / math.log(1 - threshold**rows_per_band)
    )
    # Each odd multiplier gives a different pseudorandom permutation of the trigram hashes.
    multipliers = _splitmix64(
        np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for batch in batches:
        trigram_hashes = _splitmix64(
            batch["pieces"].flatten().to_numpy().astype(np.uint64)
        )
        lengths = batch["pieces"].value_lengths().to_numpy()
        offsets = lengths.cumsum() - lengths
        for band in multipliers.reshape(num_bands, rows_per_band):
            bucket = np.zeros(len(batch), np.uint64)
            for multiplier in band:
                bucket = _splitmix64(
                    bucket + np.minimum.reduceat(trigram_hashes * multiplier, offsets)
                )
            yield pa.record_batch({"id": batch["id"], "bucket": bucket.view(np.int64)})


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry, and add the bucket ``size`` to the remaining entries."""
    return join_group_values(
        entries,
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        ["bucket"],
    )


def _select_prefix_trigrams(names: DataFrame, threshold: float) -> DataFrame:
    """Return each name's prefix: enough of its rarest trigrams that the prefixes of any two similar names overlap."""
    trigrams = names.select("id", F.explode("pieces").alias("piece"))
    sorted_by_frequency = (
        join_group_values(trigrams, trigrams.groupBy("piece").count(), ["piece"])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "piece")))["piece"].alias(
                "pieces"
            )
        )
    )
    min_overlap = F.ceil(F.size("pieces") * threshold - 1e-9).cast("int")
    return sorted_by_frequency.select(
        "id",
        F.explode(F.slice("pieces", 1, F.size("pieces") - min_overlap + 1)).alias(
            "piece"
        ),
    )
