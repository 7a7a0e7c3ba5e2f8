"""Column-wise construction of the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection.

Follows Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012). The strings are right-aligned. Each pass inserts one more symbol of every string,
sequentially reading the previous pass's three files and sequentially writing the next three.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyarrow import fs

_BLOCK_ROWS = 1 << 18
_ROW_MASK = (1 << 32) - 1

# Sentinel that precedes the first symbol of a string. It sorts before all symbols.
_END_MARKER = 0


@dataclass(frozen=True)
class _ColumnFile:
    """A file with one 32-bit integer per sorted suffix, accessed only by sequential reads and writes."""

    files: fs.FileSystem
    name: str
    generation: int = 0
    size: int = 0

    @property
    def path(self) -> str:
        return f"{self.name}.{self.generation}"

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row offset, block)`` pairs."""
        with self.files.open_input_stream(self.path, compression=None) as source:
            for offset in range(0, self.size, _BLOCK_ROWS):
                yield offset, np.frombuffer(
                    source.read_buffer(4 * min(_BLOCK_ROWS, self.size - offset)),
                    np.int32,
                )

    def read(self) -> np.ndarray:
        return np.concatenate([block for _, block in self.blocks()])

    def created(self, values: np.ndarray) -> "_ColumnFile":
        with self.files.open_output_stream(self.path, compression=None) as out:
            out.write(values.astype(np.int32))
        return replace(self, size=len(values))

    def merged(
        self,
        rows: np.ndarray,
        values: np.ndarray,
        next_values: np.ndarray | None = None,
    ) -> "_ColumnFile":
        """Write the next generation with ``values`` inserted at ``rows``, and delete the current file.

        ``next_values`` overwrites the row after each inserted row, unless that row is also newly inserted.
        """
        result = replace(
            self, generation=self.generation + 1, size=self.size + len(rows)
        )
        insert_at = rows - np.arange(len(rows))
        with self.files.open_output_stream(result.path, compression=None) as out:
            for offset, block in self.blocks():
                in_block = slice(
                    *np.searchsorted(insert_at, [offset, offset + len(block)])
                )
                if next_values is not None:
                    block = block.copy()
                    block[insert_at[in_block] - offset] = next_values[in_block]
                out.write(
                    np.insert(block, insert_at[in_block] - offset, values[in_block])
                )
            out.write(values[insert_at == self.size].astype(np.int32))
        self.files.delete_file(self.path)
        return result


def sort_suffixes(
    symbols: np.ndarray, bounds: np.ndarray, scratch_uri: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the non-empty suffixes of a collection of non-empty strings, whose symbols are numbered from 1.

    Returns the suffix array (positions in ``symbols``) and the LCP array (each suffix's longest common prefix length
    with the previous one). Ties are broken by string order. Temporary files are written under ``scratch_uri``.
    """
    num_strings = len(bounds) - 1
    starts = bounds[:-1]
    positions = bounds[1:]
    rows = np.arange(num_strings)
    counts = np.zeros(symbols.max() + 1, np.int32)
    with _temporary_directory(scratch_uri) as filesystem:
        bwt_file = _ColumnFile(filesystem, "transform").created(symbols[positions - 1])
        lcp_file = _ColumnFile(filesystem, "prefixes").created(np.zeros(num_strings))
        suffix_file = _ColumnFile(filesystem, "suffixes").created(positions)
        while (active := positions > starts).any():
            starts, positions, rows = (
                starts[active],
                positions[active] - 1,
                rows[active],
            )
            order = np.argsort(symbols[positions], kind="stable")
            starts, positions, rows = starts[order], positions[order], rows[order]
            column = symbols[positions]
            np.add.at(counts, column, np.int32(1))
            ranks, prev_rows, next_rows = _scan_occurrences(
                bwt_file, column, rows, len(counts)
            )
            prev_lcp, next_lcp = _extend_lcp(
                lcp_file, np.append(prev_rows, rows), np.append(rows, next_rows)
            )
            rows = num_strings + np.cumsum(counts)[column - 1] + ranks
            bwt_file = bwt_file.merged(
                rows, np.where(positions > starts, symbols[positions - 1], _END_MARKER)
            )
            lcp_file = lcp_file.merged(rows, prev_lcp, next_lcp)
            suffix_file = suffix_file.merged(rows, positions)
        return suffix_file.read()[num_strings:], lcp_file.read()[num_strings:]


def _scan_occurrences(
    bwt_file: _ColumnFile, column: np.ndarray, rows: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the BWT for occurrences of the symbols at ``rows``.

    Returns each symbol's rank (occurrences before its row) and the rows of its previous and next occurrence, or -1.
    """
    is_queried = np.zeros(alphabet_size, bool)
    is_queried[column] = True
    chunks = [np.array([_END_MARKER, alphabet_size << 32])]
    for offset, block in bwt_file.blocks():
        hits = np.flatnonzero(is_queried.take(block))
        chunks.append(block[hits].astype(np.int64) << 32 | (hits + offset))
    occurrences = np.sort(np.concatenate(chunks))
    keys = column.astype(np.int64) << 32
    indices = np.searchsorted(occurrences, keys | rows)
    neighbours = occurrences[indices - 1], occurrences[indices + 1]
    prev_rows, next_rows = (
        np.where(neighbour >> 32 == column, neighbour & _ROW_MASK, -1)
        for neighbour in neighbours
    )
    return indices - np.searchsorted(occurrences, keys), prev_rows, next_rows


def _extend_lcp(
    lcp_file: _ColumnFile, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows after prepending the same symbol to both, reshaped into two halves.

    This is the minimum LCP over the range between the rows plus one, or 0 if either row is -1.
    """
    min_lcp = np.where((start_rows < 0) | (end_rows < 0), -1, np.iinfo(np.int32).max)
    for offset, block in lcp_file.blocks():
        pairs = np.flatnonzero(
            (min_lcp > 0)
            & (end_rows >= offset)
            & (start_rows + 1 < offset + len(block))
        )
        low = np.maximum(start_rows[pairs] + 1 - offset, 0)
        high = np.minimum(end_rows[pairs] + 1 - offset, len(block))
        # Most long ranges contain a zero, so they do not need to be scanned.
        zero_counts = np.cumsum(np.append(False, block == 0), dtype=np.int32)
        needs_scan = zero_counts[low] == zero_counts[high]
        min_lcp[pairs[~needs_scan]] = 0
        # Descending order makes the gaps between ranges empty, so reduceat does not scan them.
        order = np.flatnonzero(needs_scan)[np.argsort(-low[needs_scan])]
        minima = np.minimum.reduceat(
            np.append(block, block[:1]),
            np.column_stack([low[order], high[order]]).ravel(),
        )
        min_lcp[pairs[order]] = np.minimum(min_lcp[pairs[order]], minima[::2])
    return (min_lcp + 1).reshape(2, -1)


@contextmanager
def _temporary_directory(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory unique to this task attempt, and delete it on exit."""
    filesystem, root = fs.FileSystem.from_uri(parent)
    temp_dir = f"{root}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, filesystem)
    finally:
        filesystem.delete_dir(temp_dir)
