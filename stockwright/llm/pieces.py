"""Minimizer-based text partitioning, so that duplicate windows can be found in small, independent batches.

A window's anchor (minimizer) is its fixed-length substring with the lowest hash, the leftmost on ties (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). A piece is the text of consecutive windows that share an anchor. Every
window belongs to exactly one piece, and equal windows belong to pieces with equal anchors, at equal offsets from them.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stockwright.llm.arrays import (
    HASH_BASE,
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    factorize,
    bounds_to_row_indices,
    concat_ranges,
    find_label_runs,
)
from stockwright.llm.bwt import sort_suffixes
from stockwright.llm.frames import ColumnBatch

_BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Pieces are aligned on their anchors, so a machine word can serve as one symbol of the Burrows-Wheeler transform.
_SYMBOL_BYTES = 8


def cut_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[ColumnBatch]:
    """Split ``(data, key, copies)`` rows into pieces and yield each piece's position, anchor and content digest."""
    powers = np.cumprod(np.full(_BLOCK_WINDOWS + window, HASH_BASE))
    inverse_powers = np.cumprod(
        np.full(_BLOCK_WINDOWS + window, pow(int(HASH_BASE), -1, 1 << 64), np.uint64)
    )
    for batch in batches:
        data, bounds = flatten_bytes(batch["data"])
        for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
            block = data[block_start : block_start + _BLOCK_WINDOWS + window - 1]
            prefix_sums = np.cumsum(
                np.append(np.uint64(0), block * inverse_powers[: len(block)])
            )
            hashes = (
                prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
            ) * powers[anchor_length : len(prefix_sums)]
            anchor_positions = _minimizer_positions(hashes, window - anchor_length + 1)
            starts, ends = find_label_runs(
                anchor_positions + 1,
                np.clip(bounds - block_start, 0, len(anchor_positions)),
            )
            rows = np.searchsorted(bounds, block_start + starts, side="right") - 1
            ends = np.minimum(ends + window - 1, bounds[rows + 1] - block_start)
            has_full_window = ends - starts >= window
            rows, starts, ends = (
                rows[has_full_window],
                starts[has_full_window],
                ends[has_full_window],
            )
            block_bytes = block.tobytes()
            yield {
                "key": batch["key"].take(rows),
                "copies": batch["copies"].take(rows),
                "start": block_start + starts - bounds[rows],
                "length": ends - starts,
                "anchor": hashes[anchor_positions[starts]].view(np.int64),
                "anchor_offset": anchor_positions[starts] - starts,
                "piece": [
                    hashlib.sha256(block_bytes[start:end]).digest()[:16]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
            }


def batch_by_anchor(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces, sorted by anchor, to about ``target_bytes``, keeping each anchor's pieces in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part["data"].nbytes for part in buffered) >= target_bytes:
            pieces = pa.concat_batches(buffered)
            anchors = pieces["anchor"].to_numpy()
            last_anchor_start = np.searchsorted(anchors, anchors[-1])
            buffered = [pieces[last_anchor_start:]]
            if last_anchor_start:
                yield pieces[:last_anchor_start]
    if buffered:
        yield pa.concat_batches(buffered)


def find_repeated_spans(
    pieces: pa.RecordBatch, window: int, temp_dir: str
) -> ColumnBatch:
    """Return the ``(key, start, end)`` spans of consecutive windows that occur at least twice in a batch of pieces.

    Each piece counts as ``copies`` occurrences. At any alignment, a window contains a core of whole symbols.
    Suffixes with the same core are adjacent in the suffix array, with a longest common prefix (LCP) at least that
    long. Within each such group, the few bytes on either side of the core determine which windows are equal.
    """
    symbol_width = min(_SYMBOL_BYTES, (window + 1) // 2)
    core_symbols = (window + 1) // symbol_width - 1
    data, bounds = flatten_bytes(pieces["data"])
    padded = np.pad(data, 2 * _SYMBOL_BYTES)

    def gather_bytes(starts: np.ndarray, length: int) -> np.ndarray:
        return sliding_window_view(padded, length)[starts + 2 * _SYMBOL_BYTES]

    alignment_offsets = pieces["anchor_offset"].to_numpy() % symbol_width
    symbol_counts = (np.diff(bounds) - alignment_offsets) // symbol_width
    symbol_rows = bounds_to_row_indices(sizes_to_bounds(symbol_counts))
    symbol_offsets = (bounds[:-1] + alignment_offsets)[
        symbol_rows
    ] + symbol_width * concat_ranges(np.zeros_like(symbol_counts), symbol_counts)
    packed = gather_bytes(symbol_offsets, _SYMBOL_BYTES).view(">u8")[:, 0] >> 8 * (
        _SYMBOL_BYTES - symbol_width
    )
    symbols = factorize(pa.array(packed))[0] + 1
    suffix_array, lcp = sort_suffixes(symbols, sizes_to_bounds(symbol_counts), temp_dir)

    group_ids = np.cumsum(lcp < core_symbols, dtype=np.int32)
    rows = symbol_rows[suffix_array]
    core_starts = symbol_offsets[suffix_array]
    weights = pieces["copies"].to_numpy()[rows]
    is_candidate = (np.bincount(group_ids, weights)[group_ids] > 1) & (
        core_starts + core_symbols * symbol_width <= bounds[rows + 1]
    )
    group_ids = group_ids[is_candidate]
    rows = rows[is_candidate]
    core_starts = core_starts[is_candidate]
    weights = weights[is_candidate]

    context_bytes = window - core_symbols * symbol_width
    left_context = gather_bytes(core_starts - symbol_width, symbol_width)
    right_context = gather_bytes(
        core_starts + core_symbols * symbol_width, context_bytes
    )
    contexts = np.hstack(
        [left_context, group_ids[:, None].view(np.uint8), right_context]
    )
    key_bytes = context_bytes + group_ids.itemsize
    is_repeated = np.zeros(len(data), bool)
    for shift in range(symbol_width):
        in_bounds = np.flatnonzero(
            (core_starts - shift >= bounds[rows])
            & (core_starts - shift + window <= bounds[rows + 1])
        )
        keys = contexts[
            in_bounds, symbol_width - shift : symbol_width - shift + key_bytes
        ].ravel()
        key_ids, _ = factorize(
            to_binary_array(keys, np.arange(len(in_bounds) + 1) * key_bytes)
        )
        is_repeated[core_starts[in_bounds] - shift] = (
            np.bincount(key_ids, weights[in_bounds])[key_ids] > 1
        )

    starts, ends = find_label_runs(is_repeated, bounds)
    span_rows = np.searchsorted(bounds, starts, side="right") - 1
    return {
        "key": pieces["key"].take(span_rows),
        "start": starts - bounds[span_rows],
        "end": ends - bounds[span_rows] + window - 1,
    }


def _minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of hashes, comparing only the high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        stride = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-stride], minima[stride:])
        current_size += stride
    return (minima & _POSITION_MASK).view(np.int64)
