"""Quality filters based on repetition within a document. No shuffle is required.

The metrics and their default thresholds follow Rae et al., "Scaling language models" (2021).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.arrays import (
    HASH_BASE,
    sizes_to_bounds,
    flatten_bytes,
    factorize,
    bounds_to_row_indices,
    mix_hash64,
)
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    sanitized_text,
    with_struct_fields,
)
from stockwright.llm.words import NOT_SPACE, Words, byte_class, utf8_start_mask

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_NOT_LINE_BREAK = byte_class(rb"[^\n]")
_REPEAT_WINDOW = 5

_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds that a text must meet to be kept. The n-gram thresholds are keyed by n-gram length."""

    min_words: int = 10
    repeat_word_percent: int = 20
    duplicate_lines: float = 0.30
    duplicate_line_chars: float = 0.20
    top_gram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    duplicate_gram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def by_column(self) -> dict[str, float]:
        return {
            "dup_line_share": self.duplicate_lines,
            "dup_line_char_share": self.duplicate_line_chars,
            **{
                f"top_{n}gram_char_share": limit
                for n, limit in self.top_gram_chars.items()
            },
            **{
                f"dup_{n}gram_char_share": limit
                for n, limit in self.duplicate_gram_chars.items()
            },
        }


def measure_repetition(
    docs: DataFrame, limits: RepetitionLimits | None = None
) -> DataFrame:
    """Add repetition counts and fractions for each text, along with the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace, and character counts include only the code points within words.

    - ``n_words``, ``word_chars``, and ``n_symbols`` (occurrences of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line, also as fractions of lines and of characters.
    - ``n_repeat_words``: words in 5-grams that occur more than once, including the first occurrence.
    - ``top_<n>gram_char_share``: fraction of characters in the most frequent repeated n-gram, ties broken by coverage.
    - ``dup_<n>gram_char_share``: fraction of characters in n-grams that duplicate an earlier one, each counted once.

    ``base_failed`` means too few words or too many repeated words. ``kept`` additionally requires every fraction to
    be within its limit. Null or empty text scores zero on all metrics and fails the minimum word count.
    """
    limits = limits or RepetitionLimits()
    schema = ", ".join(
        [_RESULT_SCHEMA, *(f"{name} double" for name in limits.by_column())]
    )
    return with_struct_fields(
        docs, make_batch_udf(partial(_measure_batch, limits), schema)(sanitized_text())
    )


def _measure_batch(limits: RepetitionLimits, texts: pa.Array) -> ColumnBatch:
    data, bounds = flatten_bytes(texts)
    words = Words.of_texts(texts, NOT_SPACE)
    continuation_byte_words = np.searchsorted(
        words.ends, np.flatnonzero(~utf8_start_mask(data)), side="right"
    )
    char_offsets = sizes_to_bounds(
        words.ends
        - words.starts
        - np.bincount(continuation_byte_words, minlength=len(words))
    )
    n_words = np.diff(words.bounds)
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_by_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.text_of(word_indices), weights, len(texts)).astype(
            np.int64
        )

    def char_fraction(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_by_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    line_starts, line_ends, is_duplicate = _find_duplicate_lines(texts, words)
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOLS.take(data)), bounds)
        ),
        "n_dup_lines": sum_by_text(line_starts[is_duplicate]),
        "dup_line_share": sum_by_text(line_starts[is_duplicate])
        / np.maximum(sum_by_text(line_starts), 1),
        "dup_line_char_share": char_fraction(
            line_starts[is_duplicate], line_ends[is_duplicate]
        ),
    }
    max_n = max([_REPEAT_WINDOW, *limits.top_gram_chars, *limits.duplicate_gram_chars])
    for n, starts, ngram_ids in _find_repeated_ngrams(words, max_n):
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                starts, _non_overlapping_ends(starts, n) - starts
            )
        if n in limits.duplicate_gram_chars:
            duplicate_starts = starts[_mark_duplicates(ngram_ids)]
            metrics[f"dup_{n}gram_char_share"] = char_fraction(
                duplicate_starts, _non_overlapping_ends(duplicate_starts, n)
            )
        if n in limits.top_gram_chars:
            top_ngram_chars = _count_top_ngram_chars(
                words, char_offsets, n, starts, ngram_ids
            )
            metrics[f"top_{n}gram_char_share"] = top_ngram_chars / np.maximum(
                word_chars, 1
            )

    failed = (n_words < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.repeat_word_percent * n_words
    )
    within_limits = np.all(
        [metrics[name] <= limit for name, limit in limits.by_column().items()], axis=0
    )
    return {**metrics, "base_failed": failed, "kept": within_limits & ~failed}


def _find_duplicate_lines(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index range of each non-blank line, and whether it duplicates an earlier line in its text."""
    lines = Words.of_texts(texts, _NOT_LINE_BREAK)
    starts, ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_ids, _ = factorize(
        pa.array(bounds_to_row_indices(lines.bounds) << 32 | lines.ids)
    )
    return (
        starts[starts < ends],
        ends[starts < ends],
        _mark_duplicates(line_ids)[starts < ends],
    )


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, ngram_ids)`` for the n-grams that occur more than once in their text, up to ``max_n``.

    Each n-gram's 64-bit rolling hash extends the hash of its first n - 1 words, which must also be repeated.
    """
    text_indices = bounds_to_row_indices(words.bounds)
    starts = np.arange(len(words))
    text_ends = words.bounds[1:][text_indices]
    hashes = mix_hash64(-1 - text_indices)
    word_hashes = mix_hash64(np.arange(len(words.vocabulary)))
    for n in range(1, max_n + 1):
        hashes = hashes * HASH_BASE + word_hashes[words.ids[starts + n - 1]]
        ngram_ids, _ = factorize(pa.array(hashes))
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        yield n, starts[is_repeated], ngram_ids[is_repeated]
        extendable = np.flatnonzero(is_repeated & (starts + n < text_ends))
        starts = starts[extendable]
        text_ends = text_ends[extendable]
        hashes = hashes[extendable]


def _mark_duplicates(ids: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each ID. IDs must be assigned in order of first appearance."""
    return ids <= np.maximum.accumulate(np.append(-1, ids))[:-1]


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each n-gram, clipped to the start of the next. ``starts`` must be in ascending order."""
    return np.minimum(starts + n, np.append(starts[1:], starts[-1:] + n))


def _count_top_ngram_chars(
    words: Words,
    char_offsets: np.ndarray,
    n: int,
    starts: np.ndarray,
    ngram_ids: np.ndarray,
) -> np.ndarray:
    """Count the characters covered by each text's most frequent n-gram."""
    keys = np.sort(ngram_ids.astype(np.int64) << 32 | starts)
    ngram_ids, starts = np.divmod(keys, 1 << 32)
    char_counts = np.bincount(
        ngram_ids,
        char_offsets[_non_overlapping_ends(keys, n) % (1 << 32)] - char_offsets[starts],
    ).astype(np.int64)
    top_scores = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(
        top_scores,
        words.text_of(starts),
        (np.bincount(ngram_ids) << 32 | char_counts)[ngram_ids],
    )
    return top_scores % (1 << 32)
