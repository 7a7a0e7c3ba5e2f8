"""Vectorized word tokenization for batches of texts, with no Python loop over texts or words."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stockwright.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    factorize,
    find_label_runs,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table for a regex character class over all 256 byte values."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """All words of a batch, in order. Offsets are relative to the start of the batch's first text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of_runs(
        cls, values: np.ndarray, labels: np.ndarray, text_bounds: np.ndarray
    ) -> "Words":
        """Tokenize ``values``, treating each run of the same non-zero label as a word."""
        starts, ends = find_label_runs(labels, text_bounds)
        ids, vocabulary = factorize(
            to_binary_array(
                values.compress(labels != 0), sizes_to_bounds(ends - starts)
            )
        )
        return cls(starts, ends, np.searchsorted(starts, text_bounds), ids, vocabulary)

    @classmethod
    def of_texts(cls, texts: pa.Array, is_word_byte: np.ndarray) -> "Words":
        """Tokenize ``texts``, treating each run of bytes matched by a ``byte_class`` lookup table as a word."""
        data, bounds = flatten_bytes(texts)
        return cls.of_runs(data, is_word_byte.take(data), bounds)

    def __len__(self) -> int:
        return len(self.ids)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index in the batch to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first byte of every UTF-8 code point."""
    return (data & 0xC0) != 0x80
