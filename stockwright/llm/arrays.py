"""NumPy helpers for ragged arrays, stored as flat values plus ``bounds``: row start offsets and a final end offset."""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa

# Base for the rolling hashes: 2**64 divided by the golden ratio, an odd constant with well-distributed bits.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer values per row. Empty rows sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_label_runs(
    labels: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of the same non-zero label. Runs never cross row boundaries."""
    is_boundary = np.ones(len(labels) + 1, bool)
    np.not_equal(labels[1:], labels[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    labelled_runs = np.flatnonzero(labels[run_bounds[:-1]])
    return run_bounds[labelled_runs], run_bounds[labelled_runs + 1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is many times faster here than ``np.unique``'s hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with a bijective mixing function."""
    mixed = (values.astype(np.uint64) + 1) * HASH_BASE
    mixed = (mixed ^ (mixed >> 32)) * HASH_BASE
    return mixed ^ (mixed >> 29)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def vectorized_scan(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial: np.ndarray,
    size: int,
    lane: int = 128,
) -> np.ndarray:
    """Compute all states of the recurrence ``state[i] = step(state[i - 1], i)`` with a speculative parallel scan.

    A speculative scan starts from ``initial`` every ``lane`` positions. Each scan continues into the next lane and
    overwrites its states until it matches the state already stored. The result is exact for any ``step``, and converges
    quickly if the state depends only on recent inputs. States are vectors, and ``step`` receives one per row.
    """
    states = np.empty((size, len(initial)), initial.dtype)
    positions = np.arange(0, size, lane)
    current = np.tile(initial, (len(positions), 1))
    for iteration in count():
        if not len(positions):
            break
        current = step(current, positions)
        is_active = positions + 1 < size
        if iteration >= lane:
            is_active &= (current != states[positions]).any(axis=1)
        states[positions] = current
        positions = positions[is_active] + 1
        current = current[is_active]
    return states


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row bounds of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View each row of a contiguous array as a single binary value, so that Arrow can hash and compare rows."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return the integer codes and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into ``num_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
