"""Language identification for texts that may mix languages.

A word's script narrows the candidates to the languages that are written in it. Character n-grams score the word
for each candidate, and the Viterbi algorithm finds the best label sequence, given a penalty for switching language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    HASH_BASE,
    to_list_array,
    bounds_to_row_indices,
    row_sums,
    find_label_runs,
    vectorized_scan,
    mix_hash64,
    to_struct_array,
)
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    map_batches,
    sanitized_text,
    with_struct_fields,
)
from stockwright.llm.scripts import (
    NUM_SCRIPTS,
    extract_letter_words,
    script_table,
    spellings,
)
from stockwright.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS

# A language is a candidate for a script if more than this share of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02

# Scores are fixed-point integers with this many units per nat, so that ties and sums are exact.
_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(1 << 24)

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by ``(language, hashed n-gram)``, and a candidate mask by ``(script, language)``."""

    languages: list[str]
    gram_scores: np.ndarray
    candidates: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "LanguageModel":
        """Fit a model on the n-gram and script counts of the full text of every row with a non-null ``lang``.

        The counts have a fixed size per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
        """
        labelled_df = labelled_df.filter(F.col("lang").isNotNull()).select(
            sanitized_text(), F.col("lang").cast("string")
        )
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        scripts = script_table()
        partial_counts_df = map_batches(
            labelled_df,
            partial(_count_ngrams, languages, scripts),
            "cell bigint, n bigint",
            _BATCH_BYTES,
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(languages), _NUM_NGRAM_BUCKETS + NUM_SCRIPTS))
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        ngram_counts = counts[:, :_NUM_NGRAM_BUCKETS]
        letter_counts = counts[:, _NUM_NGRAM_BUCKETS:]

        # Smooth all languages with the same floor, so unseen n-grams do not favour those with little training text.
        ngram_probs = (
            0.99 * ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
            + 0.01 / _NUM_NGRAM_BUCKETS
        )
        candidates = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )
        return cls(
            languages, np.log(ngram_probs).astype(np.float32), candidates.T, scripts
        )

    def word_scores(self, words: Words, max_gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Score each distinct word for each language, from 0 for the best candidate down to ``-max_gap``.

        Also returns a mask of the words whose script has any candidate. Other words score 0 for every language.
        """
        code_points, bounds = spellings(words)
        ngram_buckets, word_starts = _hash_ngrams(code_points, bounds)
        log_probs = np.column_stack(
            [
                np.add.reduceat(row.take(ngram_buckets).mean(axis=0), word_starts)
                for row in self.gram_scores
            ]
        )
        is_candidate = self.candidates[self.scripts[code_points[bounds[:-1]]]]
        has_candidate = is_candidate.any(axis=1, keepdims=True)
        max_log_probs = log_probs.max(
            axis=1, keepdims=True, where=is_candidate | ~has_candidate, initial=-np.inf
        )
        scores = np.where(
            is_candidate,
            np.maximum(np.rint((log_probs - max_log_probs) * _UNITS_PER_NAT), -max_gap),
            _EXCLUDED_SCORE,
        )
        return (scores * has_candidate).astype(np.int32), has_candidate[:, 0]


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 24.0
) -> DataFrame:
    """Add the single-language spans ``lang_spans``, the predicted language ``lang_pred`` and its ``score``.

    ``lang_pred`` is the language with the most letters, with ties broken by model order. ``score`` is its share
    of all letters, times its probability given the words assigned to it. A switch costs ``switch_penalty`` nats,
    and one word contributes at most half of that unless its script rules a language out. Words in a script that no
    language uses take their neighbours' label but add nothing to the score. The result is ``und`` with score 0
    and no spans if the text is null or has no letters, or if the model has no languages.
    """
    penalty = max(round(switch_penalty * _UNITS_PER_NAT), 2)
    batch_bytes = _BATCH_BYTES * 2 // max(len(model.languages), 4)
    return with_struct_fields(
        docs,
        make_batch_udf(
            partial(_identify_batch, model, penalty), _RESULT_SCHEMA, batch_bytes
        )(sanitized_text()),
    )


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Label the rows of ``scores`` to maximise each text's total score, minus ``penalty`` per label switch."""
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[bounds] = True

    def forward_step(prev_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each label's path score relative to the best, clipped at ``-penalty``, where switching is no worse."""
        totals = prev_scores * ~is_boundary[positions, None] + scores[positions]
        return np.maximum(totals - totals.max(axis=1, keepdims=True), -penalty)

    path_scores = vectorized_scan(
        forward_step, np.zeros(scores.shape[1], np.int32), len(scores)
    )
    best_labels = path_scores.argmax(axis=1)

    def backtrack_step(
        next_labels: np.ndarray, offsets_from_end: np.ndarray
    ) -> np.ndarray:
        positions = len(scores) - 1 - offsets_from_end
        labels = next_labels[:, 0]
        return np.where(
            is_boundary[positions + 1] | (path_scores[positions, labels] == -penalty),
            best_labels[positions],
            labels,
        )[:, None]

    return vectorized_scan(backtrack_step, np.zeros(1, np.int64), len(scores))[::-1, 0]


def _hash_ngrams(
    code_points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at each letter and at each word's end, with one row per n-gram length.

    N-grams that would extend before the word's start use a start marker. Also returns each word's first column index.
    """
    word_starts = bounds[:-1] + np.arange(len(bounds) - 1)
    symbols = np.zeros(len(code_points) + len(word_starts), np.uint32)
    symbols[np.arange(len(code_points)) + bounds_to_row_indices(bounds)] = code_points
    hashes = unigram_hashes = mix_hash64(symbols)
    ngram_buckets = np.empty((_MAX_NGRAM_LENGTH, len(symbols)), np.int64)
    for row in ngram_buckets:
        row[:] = hashes >> (64 - _NGRAM_HASH_BITS)
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[word_starts] = 1
        hashes = prefix_hashes * HASH_BASE + unigram_hashes
    return ngram_buckets, word_starts


def _count_ngrams(
    languages: list[str], scripts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_NGRAM_BUCKETS + NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            words, _ = extract_letter_words(
                batch["text"].filter(pc.equal(batch["lang"], language)), scripts
            )
            word_counts = np.bincount(words.ids)
            code_points, bounds = spellings(words)
            weights = np.repeat(word_counts.astype(float), np.diff(bounds) + 1)
            for row in _hash_ngrams(code_points, bounds)[0]:
                counts[language][:_NUM_NGRAM_BUCKETS] += np.bincount(
                    row, weights, _NUM_NGRAM_BUCKETS
                )
            counts[language][_NUM_NGRAM_BUCKETS:] += np.bincount(
                scripts[code_points[bounds[:-1]]],
                word_counts * np.diff(bounds),
                NUM_SCRIPTS,
            )
    for language, language_counts in counts.items():
        nonzero_indices = np.flatnonzero(language_counts)
        yield {
            "cell": languages.index(language) * len(language_counts) + nonzero_indices,
            "n": language_counts[nonzero_indices].astype(np.int64),
        }


def _identify_batch(model: LanguageModel, penalty: int, texts: pa.Array) -> ColumnBatch:
    words, text_bounds = extract_letter_words(texts, model.scripts)
    if not model.languages or not len(words):
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "lang_spans": [[]] * len(texts),
        }
    scores, has_candidate = model.word_scores(words, penalty // 2)
    scores = scores.take(words.ids, axis=0)
    has_candidate = has_candidate[words.ids]
    labels = viterbi_decode(scores, words.bounds, penalty)

    run_starts, run_ends = find_label_runs(labels + 1, words.bounds)
    rows = words.text_of(run_starts)
    word_lengths = words.ends - words.starts
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (rows, labels[run_starts]),
        np.add.reduceat(word_lengths * has_candidate, run_starts),
    )
    predictions = letter_counts.argmax(axis=1)

    matches_prediction = labels[run_starts] == predictions[rows]
    logits = np.zeros_like(letter_counts)
    np.add.at(
        logits,
        rows[matches_prediction],
        np.add.reduceat(scores, run_starts, dtype=np.int64)[matches_prediction]
        / _UNITS_PER_NAT,
    )
    likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(texts)), predictions] / likelihoods.sum(
        axis=1
    )

    language_names = pa.array([*model.languages, UNDETERMINED])
    span_starts = words.starts[run_starts] - text_bounds[rows]
    span_ends = words.ends[run_ends - 1] - text_bounds[rows]
    return {
        "lang_pred": language_names.take(
            np.where(np.diff(words.bounds) > 0, predictions, len(model.languages))
        ),
        "score": confidence
        * letter_counts.max(axis=1)
        / np.maximum(row_sums(word_lengths, words.bounds), 1),
        "lang_spans": to_list_array(
            to_struct_array(
                start=span_starts,
                end=span_ends,
                lang=language_names.take(labels[run_starts]),
            ),
            rows,
            len(texts),
        ),
    }
