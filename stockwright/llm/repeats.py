"""Exact substring deduplication across a corpus, using suffix arrays.

A single suffix array over the whole corpus would have to fit on one machine. Instead, texts are split into
overlapping chunks ("pieces") so that identical windows fall in chunks with the same anchor. Only chunk metadata is
shuffled at first. Distinct chunks with a repeated anchor are then fetched and suffix-sorted in size-bounded batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    to_list_array,
    find_label_runs,
    to_struct_array,
)
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    map_batches,
    deduplicate_by_key,
    temp_column_name,
    row_key,
    with_struct_fields,
    materialize_and_free_shuffle,
)
from stockwright.llm.pieces import batch_by_anchor, cut_pieces, find_repeated_spans
from stockwright.operators.groups import join_group_values
from stockwright.sources.folders import Folder
from stockwright.staging import new_staging_path, parallelism

_PIECES_SCHEMA = "key binary, copies bigint, start int, length int, anchor bigint, anchor_offset int, piece binary"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept binary"
_COLLECTIONS_PER_TASK = 4


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    *,
    crowd: int = 512,
    collection_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same text, but never cross
    document boundaries. Duplicate rows count as repeats, null text is treated as empty, and ``doc_id`` may be
    null or non-unique. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans, as UTF-8 byte offsets)
    and ``kept``, which is binary because a span may end inside a multi-byte character.

    The other parameters only affect performance: an anchor with more than ``crowd`` distinct chunks is treated as
    skewed and split using longer anchors, and each task sorts about ``collection_bytes`` at a time. Sort files are
    written to ``spark.checkpoint.dir``, which must be on a file system that PyArrow can write to.
    """
    if not 1 <= min_length <= 1 << 20:
        raise ValueError("min_length must be between 1 and 2**20.")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        data.alias("data"),
        row_key().alias("key"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    sort_dir = Folder(
        docs.sparkSession, new_staging_path(docs.sparkSession, "suffixes")
    )
    sort_dir.make()
    finder = _RepeatFinder(min_length, crowd, collection_bytes, sort_dir.uri())
    anchor_lengths = sorted(
        {max(min_length // 3, 1), min_length - min_length // 16, min_length}
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans_by_text = (
        finder.stretches(texts, anchor_lengths)
        .groupBy(F.col("key").alias(key_col))
        .agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
    )
    joined = join_group_values(
        docs.withColumn(key_col, row_key()), spans_by_text, [key_col], "left"
    )
    return with_struct_fields(
        joined, make_batch_udf(_remove_spans, _RESULT_SCHEMA)(data, spans_col)
    ).drop(key_col, spans_col)


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    crowd: int
    collection_bytes: int
    folder: str

    def stretches(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return ``(key, start, end)`` spans that together cover the repeated windows of ``texts``."""
        anchor_length, *longer_lengths = anchor_lengths
        locations = self._places(texts, anchor_length)
        chunks = self._distinct_pieces(texts, locations)
        # The longest anchor covers the whole window, so it cannot be split further.
        is_skewed = (F.col("variants") > self.crowd) & F.lit(bool(longer_lengths))
        total_bytes, has_skew = chunks.agg(
            F.sum("length"), F.bool_or(is_skewed)
        ).first()
        spans = self._sort(chunks.filter(~is_skewed), total_bytes or 0)
        if has_skew:
            # Merge before joining: longer anchors yield up to one span per window, each fanned out per chunk location.
            skewed_spans = self.stretches(
                chunks.filter(is_skewed).select("data", "key", "copies"), longer_lengths
            )
            spans = spans.unionByName(_merge_overlapping_spans(skewed_spans))
        return locations.join(
            spans.toDF("piece", "first", "last").hint("merge"), "piece"
        ).selectExpr("key", "start + first AS start", "start + last AS end")

    def _places(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the locations of chunks whose anchor occurs more than once. Only these can contain a repeat."""
        split_into_chunks = partial(
            cut_pieces, window=self.window, anchor_length=anchor_length
        )
        locations = materialize_and_free_shuffle(
            map_batches(texts, split_into_chunks, _PIECES_SCHEMA)
        )
        repeated = (
            locations.groupBy("anchor")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
            .select("anchor")
        )
        return materialize_and_free_shuffle(
            join_group_values(locations, repeated, ["anchor"], "left_semi")
        )

    def _distinct_pieces(self, texts: DataFrame, locations: DataFrame) -> DataFrame:
        """Fetch each distinct chunk once, with its ``copies`` and its anchor's distinct chunk count (``variants``)."""
        chunks = locations.groupBy("anchor", "piece", "anchor_offset", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start")).alias("holder"),
        )
        variant_counts = chunks.groupBy("anchor").agg(F.count("*").alias("variants"))
        chunk_metadata = (
            join_group_values(chunks, variant_counts, ["anchor"])
            .select("*", "holder.*")
            .hint("merge")
        )
        joined = deduplicate_by_key(texts.drop("copies"), "key").join(
            chunk_metadata, "key"
        )
        metadata_cols = (
            "piece AS key",
            "copies",
            "anchor",
            "anchor_offset",
            "length",
            "variants",
        )
        return materialize_and_free_shuffle(
            joined.selectExpr("substr(data, start + 1, length) AS data", *metadata_cols)
        )

    def _sort(self, chunks: DataFrame, total_bytes: int) -> DataFrame:
        def find_partition_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            for anchor_batch in batch_by_anchor(batches, self.collection_bytes):
                yield find_repeated_spans(anchor_batch, self.window, self.folder)

        num_tasks = max(
            parallelism(chunks.sparkSession),
            total_bytes // (_COLLECTIONS_PER_TASK * self.collection_bytes),
        )
        return map_batches(
            chunks.repartition(num_tasks, "anchor").sortWithinPartitions("anchor"),
            find_partition_spans,
            "key binary, start int, end int",
            self.collection_bytes // 4 + 1,
        )


def _merge_overlapping_spans(stretches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each chunk. A chunk has at most as many spans as windows."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(texts: pa.Array, stretches: pa.Array) -> ColumnBatch:
    data, bounds = flatten_bytes(texts)
    starts, ends = (field.to_numpy() for field in stretches.flatten().flatten())
    offsets = np.repeat(bounds[:-1], pc.list_value_length(stretches).fill_null(0))
    is_removed = np.zeros(len(data), bool)
    for start, end in zip((offsets + starts).tolist(), (offsets + ends).tolist()):
        is_removed[start:end] = True
    starts, ends = find_label_runs(is_removed, bounds)
    rows = np.searchsorted(bounds, starts, side="right") - 1
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": n_removed,
        "removed_spans": to_list_array(
            to_struct_array(start=starts - bounds[rows], end=ends - bounds[rows]),
            rows,
            len(texts),
        ),
        "kept": to_binary_array(data[~is_removed], bounds - sizes_to_bounds(n_removed)),
    }
