"""Sparse logistic regression on term features, fitted to soft labels between 0 and 1.

Candidate terms are selected from corpus-wide counts. On its own, this would select every rare word of a positive
text with many near-duplicates. The regression weights are regularised and non-negative, so only terms that explain
the labels are kept. The fit uses every candidate term and every text.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import to_list_array, sigmoid
from stockwright.llm.frames import (
    ColumnBatch,
    map_batches,
    materialize_and_free_shuffle,
)
from stockwright.llm.terms import Terms

# Returns the labels for a batch whose first column is ``text``, given all its terms.
LabelFunction = Callable[[pa.RecordBatch, Terms], np.ndarray]

# Term counts are pre-aggregated per batch before the shuffle, so larger batches save work.
BATCH_BYTES = 3 << 20

# Of n terms that are independent of the labels, about n to this power are selected by chance.
_CHANCE_EXPONENT = 0.25

# L1 and L2 penalties (on a weight and on half its square), relative to a loss that is summed over texts.
_LASSO, _RIDGE = 0.1, 0.1
_MAX_SWEEPS = 60

# The distributed fit converges when no single weight could reduce the loss by about this much.
_TOLERANCE = 1e-6
_REMEMBERED_STEPS, _SHORTENINGS = 20, 15

# Positive texts are rare, so a false negative costs as much as this many false positives.
_FALSE_NEGATIVE_COST = 3


@dataclass(frozen=True)
class TermClassifier:
    """Linear classifier: a text's log-odds of being positive are ``bias`` plus the ``weights`` of its ``terms``."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, texts: DataFrame, label_fn: LabelFunction, base_rate: float, max_cells: int
    ) -> "TermClassifier":
        """Fit on all texts, using all predictive terms as features.

        If the terms occur more than ``max_cells`` times, the weights are warm-started on a sample of that size,
        then refined with distributed passes over all texts.
        """
        terms = _select_predictive_terms(texts, label_fn, base_rate)
        if not terms:
            return cls([], np.empty(0), math.log(base_rate / (1 - base_rate)))
        groups = _aggregate_examples(texts, label_fn, terms)
        fraction = (
            max_cells / groups.agg(F.sum(F.size("ids") * F.col("texts"))).first()[0]
        )
        weights, bias = _fit_coordinate_descent(
            _sample_groups(groups, fraction), len(terms)
        )
        if fraction < 1:
            weights, bias = _fit_distributed_lbfgs(groups, weights, bias)
        return cls(
            [term for term, weight in zip(terms, weights) if weight],
            weights[weights > 0],
            bias,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        matched_terms = Terms.of(texts, pa.array(self.terms, pa.string()))
        return sigmoid(
            self.bias
            + np.bincount(
                matched_terms.texts, self.weights[matched_terms.ids], len(texts)
            )
        )


def _select_predictive_terms(
    texts: DataFrame, label_fn: LabelFunction, base_rate: float
) -> list[str]:
    """Return the terms that occur mostly in positive texts and pass a likelihood-ratio test, highest score first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            batch_terms = Terms.of(batch["text"])
            positive = np.bincount(
                batch_terms.ids, label_fn(batch, batch_terms)[batch_terms.texts]
            )
            yield {
                "term": batch_terms.vocabulary,
                "texts": np.bincount(batch_terms.ids),
                "positive": positive,
            }

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("texts") / expected_rate)
        ).otherwise(0.0)

    partial_counts = map_batches(
        texts, count_terms, "term string, texts bigint, positive double", BATCH_BYTES
    )
    counts = materialize_and_free_shuffle(
        _rounded_totals(partial_counts, "term").filter("texts > 1")
    )
    positive = F.col("positive")
    negative = F.col("texts") - F.col("positive")
    score = log_likelihood_ratio(positive, base_rate) + log_likelihood_ratio(
        negative, 1 - base_rate
    )
    threshold = (1 - _CHANCE_EXPONENT) * math.log(counts.count() + 1)
    predictive = counts.filter(
        (positive >= max(base_rate, 0.5) * F.col("texts")) & (score > threshold)
    )
    scored = predictive.select("term", score.alias("surprise")).toArrow()
    return scored.sort_by([("surprise", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _aggregate_examples(
    texts: DataFrame, label_fn: LabelFunction, terms: list[str]
) -> DataFrame:
    """Group texts by their term ids, summing the text counts and labels."""
    vocabulary = pa.array(terms, pa.string())

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            batch_terms = Terms.of(batch["text"])
            selected = batch_terms.among(vocabulary)
            ids = to_list_array(selected.ids, selected.texts, len(batch))
            yield {
                "ids": ids,
                "texts": np.ones(len(batch), np.int64),
                "positive": label_fn(batch, batch_terms),
            }

    examples = map_batches(
        texts, featurize, "ids array<int>, texts bigint, positive double", BATCH_BYTES
    )
    return materialize_and_free_shuffle(_rounded_totals(examples, "ids"))


def _sample_groups(groups: DataFrame, fraction: float) -> pa.Table:
    """Sample groups by size with inverse-probability weighting. A ``fraction`` of 1 or more keeps all unchanged."""
    keep_prob = F.least(F.col("texts") * fraction, F.lit(1.0))
    draw = (F.xxhash64("ids") / 2.0**64 + 0.5).alias("draw")
    sample = groups.filter(draw <= keep_prob).withColumns(
        {name: F.col(name) / keep_prob for name in ("texts", "positive")}
    )
    return sample.select("*", draw).toArrow().sort_by("draw")


def _rounded_totals(df: DataFrame, key: str) -> DataFrame:
    """Sum counts and labels by ``key``, rounding so that the model does not depend on task completion order."""
    return df.groupBy(key).agg(
        F.sum("texts").alias("texts"), F.round(F.sum("positive"), 4).alias("positive")
    )


def _unpack_examples(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's row and term id, and each row's total and positive mass, weighted by false-negative cost."""
    ids = examples["ids"].combine_chunks()
    counts = examples["texts"].to_numpy()
    positive = examples["positive"].to_numpy()
    rows = pc.list_parent_indices(ids).to_numpy()
    term_ids = ids.flatten().to_numpy()
    return (
        rows,
        term_ids,
        counts + (_FALSE_NEGATIVE_COST - 1) * positive,
        _FALSE_NEGATIVE_COST * positive,
    )


def _fit_coordinate_descent(
    examples: pa.Table, num_terms: int
) -> tuple[np.ndarray, float]:
    """Fit by coordinate descent, clipping Newton steps to size 1. Each sweep skips weights that would stay at 0."""
    rows, term_ids, total_mass, positive_mass = _unpack_examples(examples)
    rows_by_term = np.split(
        rows[np.argsort(term_ids, kind="stable")],
        np.cumsum(np.bincount(term_ids, minlength=num_terms)),
    )
    weights = np.zeros(num_terms)
    bias = 0.0
    log_odds = np.zeros(len(total_mass))

    def newton_step(
        indices: np.ndarray | slice, penalty_gradient: float, min_delta: float
    ) -> float:
        probs = sigmoid(log_odds[indices])
        gradient = (
            total_mass[indices] @ probs
            - positive_mass[indices].sum()
            + penalty_gradient
        )
        delta = min(
            max(
                -gradient / (total_mass[indices] @ (probs * (1 - probs)) + _RIDGE),
                min_delta,
                -1,
            ),
            1,
        )
        log_odds[indices] += delta
        return delta

    for _ in range(_MAX_SWEEPS):
        bias += newton_step(slice(None), _RIDGE * bias, -1)
        gradients = np.bincount(
            term_ids, (total_mass * sigmoid(log_odds) - positive_mass)[rows], num_terms
        )
        for term in np.flatnonzero((weights > 0) | (gradients < -_LASSO)):
            weights[term] += newton_step(
                rows_by_term[term], _LASSO + _RIDGE * weights[term], -weights[term]
            )
    return weights, float(bias)


def _fit_distributed_lbfgs(
    groups: DataFrame, weights: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Minimise the ``_fit_coordinate_descent`` loss over all groups by projected L-BFGS, with one pass per evaluation."""
    params = np.append(weights, bias)
    is_term = np.arange(len(params)) < len(weights)
    lower_bounds = np.where(is_term, 0, -np.inf)

    def evaluate_objective(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian_diag = _compute_loss_and_derivatives(groups, x)
        penalty = _LASSO * x[:-1].sum() + _RIDGE * (x @ x) / 2
        return (
            loss + penalty,
            gradient + _LASSO * is_term + _RIDGE * x,
            hessian_diag + _RIDGE,
        )

    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient, hessian_diag = evaluate_objective(params)
    while True:
        is_free = (params > lower_bounds) | (gradient < 0)
        if (gradient**2 / hessian_diag)[is_free].max() < _TOLERANCE:
            break
        direction = _lbfgs_direction(
            gradient * is_free,
            hessian_diag,
            [(s * is_free, y * is_free) for s, y in history],
        )
        for step_size in 0.25 ** np.arange(_SHORTENINGS):
            trial = np.maximum(params + step_size * direction, lower_bounds)
            trial_result = evaluate_objective(trial)
            if trial_result[0] < loss:
                history.append((trial - params, trial_result[1] - gradient))
                params, (loss, gradient, hessian_diag) = trial, trial_result
                break
        else:
            # If the line search fails even without history, only rounding error remains.
            if not history:
                break
            history.clear()
    return params[:-1], float(params[-1])


def _lbfgs_direction(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Approximate the Newton step by two-loop recursion over past parameter changes ``s`` and gradient changes ``y``."""
    history = [(s, y) for s, y in history if s @ y > 0]
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    direction /= hessian_diag
    for s, y in history[-1:]:
        direction *= s @ y / (y @ (y / hessian_diag))
    for s, y in history:
        direction += (alphas.pop() - y @ direction / (s @ y)) * s
    return direction


def _compute_loss_and_derivatives(
    groups: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, gradient and Hessian diagonal over all groups at ``params``, whose last entry is the bias."""
    num_params = len(params)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        sums = np.zeros((3, num_params))
        for batch in batches:
            rows, term_ids, total_mass, positive_mass = _unpack_examples(
                pa.Table.from_batches([batch])
            )
            log_odds = params[-1] + np.bincount(rows, params[term_ids], len(batch))
            probs = sigmoid(log_odds)
            sums[0, -1] += (
                total_mass @ np.logaddexp(0, log_odds) - positive_mass @ log_odds
            )
            for acc, by_row in zip(
                sums[1:],
                (total_mass * probs - positive_mass, total_mass * probs * (1 - probs)),
            ):
                acc += np.append(
                    np.bincount(term_ids, by_row[rows], num_params - 1), by_row.sum()
                )
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield {
            "id": nonzero,
            "loss": sums[0, nonzero],
            "slope": sums[1, nonzero],
            "curvature": sums[2, nonzero],
        }

    partial_sums = map_batches(
        groups,
        aggregate_partition,
        "id bigint, loss double, slope double, curvature double",
        BATCH_BYTES,
    )
    value_cols = partial_sums.columns[1:]
    # Sum as decimals so that the result does not depend on summation order.
    exact_sums = (
        F.sum(F.col(name).cast("decimal(28, 12)")).cast("double").alias(name)
        for name in value_cols
    )
    table = partial_sums.groupBy("id").agg(*exact_sums).toArrow()
    totals = np.zeros((3, num_params))
    totals[:, table["id"].to_numpy()] = [table[name].to_numpy() for name in value_cols]
    return totals[0, -1], totals[1], totals[2]
