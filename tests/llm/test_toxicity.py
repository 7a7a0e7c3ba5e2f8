"""Tests for toxicity scoring. All abusive texts in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm import queries
from stockwright.llm.classifier import TermClassifier
from stockwright.llm.label_model import LabelModel
from stockwright.llm.terms import Terms
from stockwright.llm.toxicity import ToxicityModel, score_toxicity
from stockwright.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)


def test_terms_include_words_and_stems():
    terms = Terms.of(pa.array(["Éléphant, it's... IT", "", "?!"]))
    assert terms.texts.tolist() == [0] * 4
    assert set(terms.vocabulary.take(terms.ids).to_pylist()) == {
        "éléphant",
        "éléph*",
        "it",
        "s",
    }


def test_labeling_functions_fire_only_on_matching_text():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    votes = labeling_functions.votes(
        pa.array(["You are such an IDIOT, shut up", "Thanks!", ""])
    )
    fired = [
        {name for bit, name in enumerate(labeling_functions.names) if vote >> bit & 1}
        for vote in votes
    ]
    assert fired == [{"stupidity", "name_calling", "dismissal"}, {"courtesy"}, set()]


def test_unsupervised_label_model_recovers_accuracies_and_downweights_duplicate_function():
    rng = np.random.default_rng(1)
    true_labels = rng.random(100_000) < 0.2
    firing_rates = [(0.7, 0.02), (0.6, 0.05), (0.5, 0.01), (0.6, 0.03), (0.4, 0.2)]
    fired = [
        rng.random(len(true_labels)) < np.where(true_labels, *rate)
        for rate in firing_rates
    ]
    fired.append(fired[4])
    votes, counts = np.unique(
        sum(column.astype(int) << bit for bit, column in enumerate(fired)),
        return_counts=True,
    )
    model = LabelModel.fit(votes, counts, np.full(len(votes), np.nan), 6)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[column].mean() for column in fired], abs=0.05
    )
    assert model.correlations[4, 5] > 100 * model.correlations[0, 1]
    assert model.posterior(np.array([0b110000]))[0] < 0.1


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rng = random.Random(2)
    insults = ["idiot", "loser", "scum", "bullshit", "despise", "blorf"]
    texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.sample(insults, 4)) if n % 5 == 0 else ''}"
        for n in range(600)
    ]
    model = ToxicityModel.fit(create_documents_df(spark, texts + EDGE_CASE_TEXTS))
    assert "blorf" in model.classifier.terms
    eval_texts = [
        "Blorf, idiot, SCUM!",
        f"{generate_text(rng, 300_000)} blorf idiot scum",
        generate_text(rng, 40),
        None,
        "",
    ]
    rows = collect_sorted_by_id(
        score_toxicity(create_documents_df(spark, eval_texts), model)
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0, 0] and rows[3].score == rows[
        4
    ].score > 0


def test_duplicated_toxic_text_does_not_make_benign_words_toxic(spark):
    rng = random.Random(3)
    benign_words = [f"w{n}" for n in range(40)]
    texts = [
        f"{generate_text(rng, 30)} {'blorf' if n % 5 == 0 else ''}" for n in range(800)
    ]
    texts += [" ".join([*benign_words, "blorf"])] * 100
    labels = spark.createDataFrame(
        enumerate(int("blorf" in text) for text in texts), "doc_id bigint, toxic int"
    )
    model = ToxicityModel.fit(create_documents_df(spark, texts), labels, max_cells=3000)
    eval_df = create_documents_df(
        spark, [" ".join([generate_text(rng, 30), *benign_words[::3]]), "blorf"]
    )
    assert [
        row.predicted for row in collect_sorted_by_id(score_toxicity(eval_df, model))
    ] == [0, 1]


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_learns_rare_toxic_word_despite_duplicated_long_toxic_texts(spark, ending):
    rng = random.Random(4)
    benign_word_lists = [[f"{letter}{n}" for n in range(3000)] for letter in "abcd"]
    clean_texts = [f"{generate_text(rng, 30)} copy {n % 30}" for n in range(1500)]
    toxic_texts = [
        f"{generate_text(rng, 30)} {word}" for word in ["blorf"] * 100 + ["zarg"] * 20
    ]
    toxic_texts += [
        " ".join([*words, "blorf"]) + ending.format(n)
        for words in benign_word_lists
        for n in range(30)
    ]
    labels = spark.createDataFrame(
        enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)),
        "doc_id bigint, toxic int",
    )
    model = ToxicityModel.fit(
        create_documents_df(spark, clean_texts + toxic_texts), labels
    )
    eval_df = create_documents_df(
        spark, ["zarg", "blorf", " ".join(benign_word_lists[0])]
    )
    assert [
        row.predicted for row in collect_sorted_by_id(score_toxicity(eval_df, model))
    ] == [1, 1, 0]


def test_exact_duplicates_do_not_change_model(spark):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 30)} {'idiot scum' if n % 5 == 0 else ''}"
        for n in range(200)
    ]
    baseline, with_duplicates = (
        ToxicityModel.fit(create_documents_df(spark, train_texts)).classifier
        for train_texts in (texts, texts + texts[:1] * 500)
    )
    assert with_duplicates.terms == baseline.terms and "scum" in baseline.terms
    assert [*with_duplicates.weights, with_duplicates.bias] == pytest.approx(
        [*baseline.weights, baseline.bias]
    )


def test_distributed_fit_learns_terms_missing_from_initial_sample(spark):
    rows = [(f"t{n % 40} u{n}", 1.0) for n in range(400)] + [
        (f"u{n}", 0.0) for n in range(2000)
    ]
    train_df = spark.createDataFrame(rows, "text string, label double")
    in_memory, distributed = (
        TermClassifier.fit(
            train_df, lambda batch, _: batch["label"].to_numpy(), 1 / 6, max_cells
        )
        for max_cells in (400, 10)
    )
    assert distributed.terms == in_memory.terms and len(distributed.terms) == 40
    assert [*distributed.weights, distributed.bias] == pytest.approx(
        [*in_memory.weights, in_memory.bias], abs=0.01
    )


def test_handles_null_conflicting_and_orphaned_labels(spark):
    labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (None, 1), (99, 1)], "doc_id bigint, toxic int"
    )
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    assert all(
        0 < row.score < 0.7
        for row in score_toxicity(docs, ToxicityModel.fit(docs, labels)).collect()
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    eval_df = scores.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).select("predicted", "toxic", "quality")
    predicted, toxic, is_prose = np.array(eval_df.collect(), bool).T
    assert toxic[predicted].mean() > 0.95
    # Low-quality documents can be labeled toxic without containing a toxic word, so measure recall on prose only.
    assert predicted[toxic & is_prose].mean() > 0.95
