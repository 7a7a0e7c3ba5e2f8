"""A toxicity classifier trained with weak supervision.

Labeling functions (lexicons and regex patterns) vote on every document. A label model combines the votes into
probabilistic labels, and a logistic regression trained on them learns which terms indicate toxicity, including
terms that no labeling function covers. Gold labels are optional. They are used to learn additional lexicons, in any
language, and to calibrate the label model. Duplicate texts add no evidence, so texts are deduplicated first.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.classifier import BATCH_BYTES, LabelFunction, TermClassifier
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    deduplicate_by_key,
    sanitized_text,
    with_struct_fields,
    materialize_and_free_shuffle,
)
from stockwright.llm.label_model import LabelModel
from stockwright.llm.terms import Terms
from stockwright.llm.voters import LEXICONS, PATTERNS, LabelingFunctions

# Log-odds thresholds on gold labels: the minimum weight of a lexicon term, and the cutoff for confidently toxic text.
_TERM_LOG_ODDS, _SURE_LOG_ODDS = 0.5, 2.2


@dataclass(frozen=True)
class ToxicityModel:
    """Scoring uses only ``classifier``. ``voters`` and ``label_model`` record how its training labels were derived."""

    classifier: TermClassifier
    voters: LabelingFunctions
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        labeling_functions: LabelingFunctions | None = None,
        *,
        max_labels: int = 200_000,
        max_cells: int = 2_000_000,
    ) -> "ToxicityModel":
        """Train on ``docs``, with optional gold ``labels`` given as ``(doc_id, toxic)`` rows.

        Label rows with nulls and IDs with conflicting labels are ignored. At most ``max_labels`` are used, sampled
        by a hash of the ID, so that they can be broadcast. Votes and terms are counted over all distinct texts,
        and every informative term is used as a feature. The classifier is fitted in memory if these terms occur at
        most ``max_cells`` times, and in Spark otherwise.
        """
        labeling_functions = labeling_functions or LabelingFunctions(LEXICONS, PATTERNS)
        fit_classifier = partial(TermClassifier.fit, max_cells=max_cells)
        texts = _deduplicate_texts(
            _join_labels(docs.select("doc_id", sanitized_text()), labels, max_labels)
        )
        if labels is not None:
            learned_lexicons = _learn_lexicons(
                texts.filter("label IS NOT NULL"), fit_classifier
            )
            labeling_functions = LabelingFunctions(
                {**labeling_functions.lexicons, **learned_lexicons},
                labeling_functions.patterns,
            )
        label_model = _fit_label_model(texts, labeling_functions)

        def compute_posterior(batch: pa.RecordBatch, terms: Terms) -> np.ndarray:
            return label_model.posterior(labeling_functions.votes(batch["text"], terms))

        return cls(
            fit_classifier(texts.select("text"), compute_posterior, label_model.prior),
            labeling_functions,
            label_model,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    The score depends only on the text. A null or empty text scores the same as one with no in-vocabulary terms.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        scores = model.classifier.probabilities(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_struct_fields(
        docs,
        make_batch_udf(score_batch, "score double, predicted int", BATCH_BYTES)(
            sanitized_text()
        ),
    )


def _join_labels(
    texts: DataFrame, labels: DataFrame | None, max_labels: int
) -> DataFrame:
    if labels is None:
        return texts.withColumn("label", F.lit(None).cast("double"))
    non_null_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).cast("double").alias("label")
    ).dropna()
    consistent_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return texts.join(
        F.broadcast(
            materialize_and_free_shuffle(
                consistent_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
            )
        ),
        "doc_id",
        "left",
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with the mean of its non-null ``label`` values.

    Unique texts are not shuffled, provided Spark can broadcast the digests of the duplicated ones.
    """
    hashed = texts.select(
        "text", "label", F.unhex(F.left(F.sha2("text", 256), F.lit(32))).alias("digest")
    )
    digest_counts = hashed.groupBy("digest").agg(
        F.count("*").alias("copies"), F.avg("label").alias("label")
    )
    duplicate_digests = materialize_and_free_shuffle(
        digest_counts.filter("copies > 1").drop("copies")
    )
    deduplicated = materialize_and_free_shuffle(
        deduplicate_by_key(
            hashed.drop("label").join(duplicate_digests, "digest"), "digest"
        )
    )
    return (
        hashed.join(duplicate_digests, "digest", "left_anti")
        .unionByName(deduplicated)
        .select("text", "label")
    )


def _learn_lexicons(
    labeled_texts: DataFrame,
    fit_classifier: Callable[[DataFrame, LabelFunction, float], TermClassifier],
) -> dict[str, dict[str, float]]:
    """Learn four lexicons from gold labels: three that fire on at least 1, 2 or 3 toxic terms, and a weighted one."""
    count, toxic_count = labeled_texts.agg(F.count("*"), F.sum("label")).first()
    classifier = fit_classifier(
        labeled_texts,
        lambda batch, _: batch["label"].to_numpy(),
        ((toxic_count or 0) + 0.5) / (count + 1),
    )
    toxic_terms = [
        term
        for term, weight in zip(classifier.terms, classifier.weights)
        if weight >= _TERM_LOG_ODDS
    ]
    weights = classifier.weights / max(_SURE_LOG_ODDS - classifier.bias, _TERM_LOG_ODDS)
    count_lexicons = {
        f"learned_{min_terms}": dict.fromkeys(toxic_terms, 1 / min_terms)
        for min_terms in (1, 2, 3)
    }
    return {**count_lexicons, "learned_weights": dict(zip(classifier.terms, weights))}


def _fit_label_model(
    texts: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    votes_udf = make_batch_udf(
        lambda batch: {"votes": labeling_functions.votes(batch)},
        "votes bigint",
        BATCH_BYTES,
    )
    vote_counts = (
        with_struct_fields(texts, votes_udf("text"))
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    return LabelModel.fit(
        *(vote_counts[name].to_numpy() for name in ("votes", "count", "label")),
        len(labeling_functions.names),
    )
