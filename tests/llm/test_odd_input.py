"""Edge case tests for all operators: empty tables, duplicate rows, null IDs and column name collisions."""

import pytest
from pyspark.sql import functions as F

from stockwright.llm import bpe
from stockwright.llm.decontamination import decontaminate
from stockwright.llm.language import LanguageModel, identify_languages
from stockwright.llm.licenses import find_licenses
from stockwright.llm.repeats import remove_repeats
from stockwright.llm.repetition import measure_repetition
from stockwright.llm.secrets import redact_secrets
from stockwright.llm.simhash import fingerprints, find_near_duplicates
from stockwright.llm.toxicity import ToxicityModel, score_toxicity
from stockwright.llm.urls import filter_urls, build_rule_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_row_counts, create_documents_df

NATIVE_OPERATORS = ["secrets", "licenses", "urls"]
OPERATOR_NAMES = [
    "repeats",
    "decontamination",
    "bpe",
    "fingerprints",
    "language",
    "toxicity",
    "repetition",
    *NATIVE_OPERATORS,
]
INTERNAL_COLUMN_NAMES = [
    "key",
    "data",
    "start",
    "token",
    "label",
    "kind",
    "action",
    "weight",
    "row",
    "a.b",
]
RESULT_COLUMN_NAMES = [
    "kept",
    "N_WORDS",
    "item_ids",
    "token_ids",
    "fingerprint",
    "score",
    "secrets",
    "licenses",
    "rule",
]


@pytest.fixture(scope="module")
def operators(spark, word_vocabulary):
    benchmark = spark.createDataFrame(
        [(1, "some other words")], "item_id bigint, text string"
    )
    return {
        "repeats": remove_repeats,
        "decontamination": lambda docs: decontaminate(docs, benchmark),
        "bpe": lambda docs: bpe.decode(
            bpe.encode(docs, word_vocabulary), word_vocabulary
        ),
        "fingerprints": fingerprints,
        "language": lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
        "toxicity": lambda docs: score_toxicity(docs, ToxicityModel.fit(docs)),
        "repetition": measure_repetition,
        "secrets": redact_secrets,
        "licenses": find_licenses,
        "urls": lambda docs: filter_urls(
            docs, build_rule_table(spark, {"net/": "block"}, {"^x^": "block"})
        ),
    }


@pytest.fixture(scope="module")
def docs(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 5L AS doc_id, CAST(X'61FF2062C3' AS string) AS text"
    )
    base_df = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1, 1] * len(EDGE_CASE_TEXTS)
    ).union(invalid_utf8_df)
    extra_columns = {
        name: F.create_map(F.lit("was"), F.lit(name))
        for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    }
    return base_df.withColumns(
        {
            "lang": F.when(F.col("doc_id") == 1, "en"),
            "url": F.col("text"),
            **extra_columns,
        }
    )


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_preserves_row_count_and_passthrough_columns(operators, docs, name):
    result = operators[name](docs)
    rows = result.drop("text", "url").collect()
    assert len(rows) == docs.count() and len(
        {column.lower() for column in result.columns}
    ) == len(result.columns)
    assert all(
        row[column] == {"was": column}
        for row in rows
        for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_empty_input_returns_empty_output(operators, docs, name):
    assert operators[name](docs.where("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_avoid_python_udfs_and_cross_joins(operators, docs, name):
    plan = operators[name](docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_find_near_duplicates_returns_one_row_per_input_row(docs):
    assert collect_row_counts(
        find_near_duplicates(docs), "doc_id"
    ) == collect_row_counts(docs, "doc_id")
    assert find_near_duplicates(docs.where("doc_id < 0")).collect() == []
