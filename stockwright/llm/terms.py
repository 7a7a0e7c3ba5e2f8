"""Term extraction for batches of texts.

A text's terms are its lowercased words and the stems of its longer words. A stem is the first five characters
followed by ``*``, which is crude but language-independent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.arrays import (
    sizes_to_bounds,
    distinct,
    factorize,
    bounds_to_row_indices,
    concat_ranges,
)
from stockwright.llm.words import NOT_SPACE, Words

_STEM_LENGTH = 5


@dataclass(frozen=True)
class Terms:
    """A sparse document-term matrix, stored as distinct (text index, term ID) pairs sorted by text index."""

    texts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> "Terms":
        """Extract the terms of ``texts``, restricted to ``vocabulary`` if one is given."""
        chunks = Words.of_texts(texts, NOT_SPACE)
        chunk_indices, terms = _extract_chunk_terms(
            chunks.vocabulary.cast(pa.large_string())
        )
        if vocabulary is None:
            ids, vocabulary = factorize(terms)
        else:
            ids = _places(terms, vocabulary)
        order = np.flatnonzero(ids >= 0)[
            np.argsort(chunk_indices[ids >= 0], kind="stable")
        ]
        term_counts = np.bincount(
            chunk_indices[order], minlength=len(chunks.vocabulary)
        )
        positions = np.flatnonzero(term_counts[chunks.ids])
        chunk_ids = chunks.ids[positions]
        term_ids = ids[order][
            concat_ranges(
                sizes_to_bounds(term_counts)[chunk_ids], term_counts[chunk_ids]
            )
        ]
        return cls._of_pairs(
            np.repeat(
                bounds_to_row_indices(chunks.bounds)[positions], term_counts[chunk_ids]
            ),
            term_ids,
            vocabulary,
        )

    def among(self, vocabulary: pa.Array) -> "Terms":
        """Filter to the terms in ``vocabulary`` and remap their IDs to it."""
        ids = _places(self.vocabulary, vocabulary)[self.ids]
        return self._of_pairs(self.texts[ids >= 0], ids[ids >= 0], vocabulary)

    @classmethod
    def _of_pairs(
        cls, text_indices: np.ndarray, term_ids: np.ndarray, vocabulary: pa.Array
    ) -> "Terms":
        packed_pairs = distinct(text_indices << 32 | term_ids)
        return cls(packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, vocabulary)


def _places(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(terms, vocabulary.cast(terms.type)).fill_null(-1).to_numpy()


def _extract_chunk_terms(chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract terms from whitespace-delimited chunks and return parallel arrays of chunk indices and terms."""
    chunks = pc.utf8_lower(chunks)
    is_alnum = pc.utf8_is_alnum(chunks).to_numpy(False)
    parts = pc.split_pattern_regex(chunks.filter(~is_alnum), r"[^\p{L}\p{M}\p{N}]+")
    words = pa.concat_arrays([chunks.filter(is_alnum), parts.flatten()])
    chunk_indices = np.append(
        np.flatnonzero(is_alnum),
        np.flatnonzero(~is_alnum)[pc.list_parent_indices(parts).to_numpy()],
    )
    lengths = pc.utf8_length(words).to_numpy()
    stems = pc.utf8_replace_slice(
        words.filter(lengths > _STEM_LENGTH), _STEM_LENGTH, 2**31, "*"
    )
    terms = pa.concat_arrays([words.filter(lengths > 0), stems])
    return (
        np.append(chunk_indices[lengths > 0], chunk_indices[lengths > _STEM_LENGTH]),
        terms,
    )
