"""Split a CSV or JSON file of any size into independently parseable blocks.

Each block is a self-contained document: the header plus complete rows, or an array of complete elements.
It is yielded with its record offset (the number of preceding records). The file is well-formed if and only if
all its blocks are. This module only finds block boundaries, and needs memory for one block or one record,
whichever is larger.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np

from stockwright.sources.records import CSV_ROW_PATTERN

ReadFn = Callable[[int], bytes]

_CSV_ROW_PATTERN = re.compile(rf"{CSV_ROW_PATTERN}[\r\n]?".encode())
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_JSON_WHITESPACE = b" \t\r\n"
_DEPTH_DELTA_BY_BYTE = np.array(
    [(value in b"[{") - (value in b"]}") for value in range(256)], np.int8
)


def csv_blocks(read: ReadFn, block_bytes: int) -> Iterator[tuple[int, bytes]]:
    header = b""
    record_offset = 0
    buffer = b""
    chunk = read(block_bytes)
    while next_chunk := read(max(block_bytes, len(buffer))):
        # Buffer the last row, as it may continue in the next chunk.
        *rows, buffer = _CSV_ROW_PATTERN.findall(buffer + chunk) or [b""]
        if rows and not header:
            header = rows.pop(0)
        if rows:
            yield record_offset, b"".join([header, *rows])
        record_offset = record_offset + len(rows)
        chunk = next_chunk
    yield record_offset, header + buffer + chunk


def json_blocks(read: ReadFn, block_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split JSON into blocks. A non-array document has no records and is split at any depth, for validation only."""
    record_offset = 0
    buffer = b""
    chunk = read(block_bytes)
    while next_chunk := read(max(block_bytes, len(buffer))):
        buffer, chunk = buffer + chunk, next_chunk
        if split_point := _find_last_split_comma(buffer):
            comma_offset, record_count, open_brackets = split_point
            yield record_offset, buffer[:comma_offset] + open_brackets[::-1].translate(
                bytes.maketrans(b"[{", b"]}")
            )
            record_offset = record_offset + record_count
            buffer = (
                open_brackets[:-1].replace(b"{", b'{"":')
                + open_brackets[-1:]
                + buffer[comma_offset + 1 :]
            )
    yield record_offset, buffer + chunk


def _find_last_split_comma(data: bytes) -> tuple[int, int, bytes] | None:
    """Return the last splittable comma's byte offset, 1-based index among candidate commas, and unclosed brackets."""
    byte_values = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", data), np.uint8)
    token_offsets = np.flatnonzero(
        ~np.logical_xor.accumulate(byte_values == ord('"'))
        & ~np.isin(byte_values, list(_JSON_WHITESPACE))
    )
    tokens = byte_values[token_offsets]
    depth_deltas = _DEPTH_DELTA_BY_BYTE[tokens]
    depths = np.cumsum(depth_deltas)
    is_array = tokens[:1].tobytes() == b"["
    comma_indices = np.flatnonzero(
        (tokens == ord(",")) & (depths == 1 if is_array else depths > 0)
    )
    comma_indices = comma_indices[comma_indices < len(tokens) - 1]
    # Splitting at a leading or trailing comma would hide the syntax error by producing a valid empty array or object.
    splittable_indices = np.flatnonzero(
        (depth_deltas[comma_indices - 1] <= 0) & (depth_deltas[comma_indices + 1] >= 0)
    )
    if not len(splittable_indices):
        return None
    split_index = comma_indices[splittable_indices[-1]]
    suffix_min_depths = np.minimum.accumulate(depths[:split_index][::-1])[::-1]
    is_unclosed = (depth_deltas[:split_index] > 0) & (
        depths[:split_index] == suffix_min_depths
    )
    return (
        int(token_offsets[split_index]),
        int(splittable_indices[-1]) + 1,
        tokens[:split_index][is_unclosed].tobytes(),
    )
