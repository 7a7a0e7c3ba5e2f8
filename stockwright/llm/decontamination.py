"""Detect and remove benchmark contamination in a corpus.

The benchmark is hash-partitioned into shards of bounded size, and tasks build a suffix automaton for each shard.
The automata are shipped to the executors and the documents are streamed through them, so the corpus is never shuffled.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    sizes_to_bounds,
    range_coverage_mask,
    flatten_bytes,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    find_label_runs,
    to_struct_array,
)
from stockwright.llm.automaton import AUTOMATON_SCHEMA, Automaton
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
    materialize_and_free_shuffle,
)
from stockwright.llm.spans import replace_spans
from stockwright.llm.words import ALPHANUMERIC, Words, utf8_start_mask

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    item_coverage: float = 1.0,
    shard_bytes: int = 2 << 20,
    shards_per_pass: int = 8,
) -> DataFrame:
    """Flag the words in ``docs`` that are part of an n-gram match with the ``(item_id, text)`` rows of ``benchmark``.

    A match is ``window`` consecutive words of an item, or fewer if they cover the fraction ``item_coverage`` of
    it. By default, shorter items must therefore match in full. Words are runs of digits, letters and non-ASCII
    characters, and ASCII letters match case-insensitively. Duplicate rows get the same result. Adds ``n_words``,
    ``n_hit``, ``longest_match`` (in words, even if below ``window``), ``item_ids`` (distinct, sorted as strings)
    and ``hit_spans`` (maximal runs of flagged words). A null text has no words. An item with a null id still flags
    words but is omitted from ``item_ids``.

    At most about ``shards_per_pass * shard_bytes`` bytes of the benchmark are shipped to the executors at once.
    A larger benchmark takes multiple passes over the documents, with the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    if not 0 < item_coverage <= 1:
        raise ValueError("item_coverage must be above 0 and at most 1.")
    items = benchmark.select(
        sanitized_text(), F.col("item_id").cast("string")
    ).distinct()
    num_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1

    def build_automaton(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        words, rows = _add_excerpts(
            _words(shard["text"].combine_chunks()), window, item_coverage
        )
        item_ids = shard["item_id"].combine_chunks().take(rows)
        return (
            Automaton.of_items(words, item_ids, window)
            .to_row()
            .append_column("shard", pa.array(key))
        )

    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("text", "item_id"), F.lit(num_shards))
    )
    automata = materialize_and_free_shuffle(
        sharded_items.groupBy("shard").applyInArrow(
            build_automaton, f"{AUTOMATON_SCHEMA}, shard bigint"
        )
    )

    prev_ids_col = temp_column_name()
    docs = docs.withColumns(
        {
            "longest_match": F.lit(0),
            "item_ids": F.array().cast("array<string>"),
            "hit_spans": F.array().cast(_SPANS_TYPE),
        }
    )
    for first_shard in range(0, num_shards, shards_per_pass):
        rows = automata.filter(
            F.col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        ).toArrow()
        match_batch = partial(
            _match_automata,
            [Automaton.from_row(rows.slice(row, 1)) for row in range(len(rows))],
            window,
        )
        docs = (materialize_and_free_shuffle(docs) if first_shard else docs).withColumn(
            prev_ids_col, F.col("item_ids")
        )
        docs = with_struct_fields(
            docs,
            make_batch_udf(match_batch, _RESULT_SCHEMA)(
                sanitized_text(), "longest_match", "hit_spans"
            ),
        )
        docs = docs.withColumn(
            "item_ids",
            F.array_sort(F.array_compact(F.array_union("item_ids", prev_ids_col))),
        )
    return docs.drop(prev_ids_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    *,
    item_coverage: float = 1.0,
) -> DataFrame:
    """Replace each span of ``text`` flagged by ``find_contamination`` with a newline.

    A span is removed if it has at least ``window`` words or covers the fraction ``item_coverage`` of an item. The
    whole document is dropped if more than ``max_coverage`` of its words are flagged. Matching runs on the input only,
    not on the cleaned text. Texts without matches, including nulls, are unchanged. The ``find_contamination``
    columns are added and describe the original text.
    """
    annotated = find_contamination(docs, benchmark, window, item_coverage=item_coverage)
    annotated = annotated.filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    cleaned_text = replace_spans(sanitized_text(), F.col("hit_spans"), "\n")
    return annotated.withColumn(
        "text", F.when(F.col("n_hit") > 0, cleaned_text).otherwise(F.col("text"))
    )


def _words(texts: pa.Array) -> Words:
    return Words.of_texts(pc.ascii_lower(texts), ALPHANUMERIC)


def _add_excerpts(
    items: Words, window: int, item_coverage: float
) -> tuple[Words, np.ndarray]:
    """Append, as separate items, the n-grams that meet ``item_coverage`` but are shorter than ``window`` and their item.

    Also returns the source item index of every resulting item.
    """
    sizes = np.diff(items.bounds)
    min_words = np.maximum(np.ceil(np.round(sizes * item_coverage, 9)), 1).astype(
        np.int64
    )
    counts = np.where(min_words < np.minimum(sizes, window), sizes - min_words + 1, 0)
    source_rows = bounds_to_row_indices(sizes_to_bounds(counts))
    lengths = np.append(sizes, min_words[source_rows])
    indices = concat_ranges(
        np.append(items.bounds[:-1], concat_ranges(items.bounds[:-1], counts)), lengths
    )
    extended = Words(
        items.starts[indices],
        items.ends[indices],
        sizes_to_bounds(lengths),
        items.ids[indices],
        items.vocabulary,
    )
    return extended, np.append(np.arange(len(sizes)), source_rows)


def _match_automata(
    automata: Sequence[Automaton],
    window: int,
    texts: pa.Array,
    longest: pa.Array,
    spans: pa.Array,
) -> ColumnBatch:
    """Match texts against the automata, merging the results with ``longest`` and ``spans`` from previous passes."""
    words = _words(texts)
    longest = np.array(longest, np.int64)
    nonempty_rows = np.flatnonzero(np.diff(words.bounds))
    starts = [
        np.repeat(words.bounds[:-1], pc.list_value_length(spans))
        + spans.flatten().field("first_word")
    ]
    ends = [starts[0] + spans.flatten().field("n_words")]
    match_rows = [np.empty(0, np.int64)]
    item_ids = [pa.array([], pa.string())]
    for automaton in automata:
        states, match_lengths = automaton.stream(words)
        longest[nonempty_rows] = np.maximum(
            longest[nonempty_rows],
            np.maximum.reduceat(match_lengths, words.bounds[nonempty_rows]),
        )
        positions, match_states = automaton.occurrences(states, match_lengths, window)
        starts.append(
            positions + 1 - np.minimum(automaton.lengths[match_states], window)
        )
        ends.append(positions + 1)
        rows, ids = automaton.items(words.text_of(positions), match_states)
        match_rows.append(rows)
        item_ids.append(ids)

    run_starts, run_ends = find_label_runs(
        range_coverage_mask(np.concatenate(starts), np.concatenate(ends), len(words)),
        words.bounds,
    )
    match_rows = np.concatenate(match_rows)
    order = np.argsort(match_rows)
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(
            words.text_of(run_starts), run_ends - run_starts, len(texts)
        ).astype(np.int64),
        "longest_match": longest,
        "item_ids": to_list_array(
            pa.concat_arrays(item_ids).take(order), match_rows[order], len(texts)
        ),
        "hit_spans": _build_spans(texts, words, run_starts, run_ends),
    }


def _build_spans(
    texts: pa.Array, words: Words, run_starts: np.ndarray, run_ends: np.ndarray
) -> pa.Array:
    """Convert runs of words to span structs with code point and word offsets relative to each text."""
    data, bounds = flatten_bytes(texts)
    continuation_offsets = np.flatnonzero(~utf8_start_mask(data))
    rows = words.text_of(run_starts)
    byte_offsets = np.stack(
        [bounds[rows], words.starts[run_starts], words.ends[run_ends - 1]]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = to_struct_array(
        start=start - text_start,
        end=end - text_start,
        first_word=run_starts - words.bounds[rows],
        n_words=run_ends - run_starts,
    )
    return to_list_array(spans, rows, len(texts))
