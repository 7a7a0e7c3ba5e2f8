import random

import numpy as np
import pytest

from stockwright.llm import queries
from stockwright.llm.arrays import sizes_to_bounds
from stockwright.llm.language import LanguageModel, viterbi_decode, identify_languages
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ung", "ei", "ör"],
    "cc": ["да", "не", "по", "ст"],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 100, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    return LanguageModel.fit(
        spark.createDataFrame(
            [*rows, (None, "aa"), ("", "dd"), ("x", None)], "text string, lang string"
        )
    )


@pytest.mark.parametrize("penalty", [2, 9, 400])
def test_viterbi_decode_returns_highest_scoring_path(penalty):
    bounds = sizes_to_bounds([0, 1, 700, 0, 3, 300])
    scores = -np.random.default_rng(penalty).integers(0, 6, (bounds[-1], 3), np.int32)
    labels = viterbi_decode(scores, bounds, penalty)
    for start, end in zip(bounds, bounds[1:]):
        best_scores = np.zeros(3)
        for row in scores[start:end]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        path = labels[start:end]
        assert (
            scores[np.arange(start, end), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_segments_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(2)
    segments = [
        (lang, generate_text(rng, num_words, SYLLABLES[lang]))
        for lang, num_words in [("aa", 30), ("bb", 90), ("cc", 1), ("aa", 20)]
    ]
    (row,) = identify_languages(
        create_documents_df(spark, ["😀 " + ". ".join(text for _, text in segments)]),
        model,
    ).collect()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.8


def test_single_foreign_word_in_same_script_does_not_switch_language(spark, model):
    (row,) = identify_languages(
        create_documents_df(spark, ["KALO mitu kami schungör lotu kalo"]), model
    ).collect()
    assert [span.lang for span in row.lang_spans] == ["aa"] and row.score > 0.99


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = (
        generate_text(rng, 100_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["bb"])
    )
    assert (
        identify_languages(create_documents_df(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [None, "", "12 ×÷ 😀 \u0301", "漢字"]), model
        )
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 0),
    ]


def test_model_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(
        spark.createDataFrame([("words", None)], "text string, lang string")
    )
    assert (
        identify_languages(create_documents_df(spark, ["words"]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, corpus_dir, corpus):
    rows = collect_sorted_by_id(queries.language_id(spark, corpus_dir))
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, corpus["lang"])
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)
