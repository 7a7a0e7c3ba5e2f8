import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockwright.llm.queries import held_out
from tests.llm.support import generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return {
        name: generate_text(rng, 200)
        for name in ("clean", "leaky", "secret", "unnamed", "item")
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    documents = [
        (1, texts["clean"]),
        (1, texts["clean"]),
        (2, texts["clean"].title().replace("É", "é")),
        (3, f"{texts['leaky']} (1) {texts['item'][:300].rpartition(' ')[0]}"),
        (4, texts["item"]),
        # This is a fake password used only for testing.
        (5, f"{texts['secret']} password=hunter2hunter2"),
        (None, texts["unnamed"]),
        (6, None),
        (7, "12 34"),
        (8, "漢字"),
    ]
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "aa" if doc_id != 8 else None, None, text and len(text))
        for doc_id, text in documents
    ]
    extra_columns = {
        name: F.lit(name)
        for name in ("score", "row", "secrets", "n_hit", "fingerprint")
    }
    spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns).write.parquet(
        str(path / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, texts["item"])], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_other_data(
    spark, folder, texts, tokenizer_dir
):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == 4
    assert {row.doc_id: row.text for row in rows} == {
        1: texts["clean"],
        3: f"{texts['leaky']} (1) \n",
        5: f"{texts['secret']} [REDACTED]",
        None: texts["unnamed"],
    }
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    for row in rows:
        assert (row.n_chars, row.token_ids) == (
            len(row.text),
            reference_tokenizer.encode(row.text, add_special_tokens=False).ids,
        )
        assert all(
            row[name] == name
            for name in ("score", "row", "secrets", "n_hit", "fingerprint")
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_schema_on_empty_input(spark, folder, name, stage):
    docs = spark.createDataFrame([], SCHEMA)
    result = stage(spark, docs, folder)
    assert (
        result.collect() == []
        and result.drop("n_tokens", "token_ids").dtypes == docs.dtypes
    )


@pytest.mark.parametrize("position, kept", list(enumerate([0, 1, 2, 2, 2])))
def test_stages_handle_all_null_rows(spark, folder, position, kept):
    _, stage = corpus_pipeline.STAGES[position]
    rows = stage(
        spark, spark.createDataFrame([(None,) * 5] * 2, SCHEMA), folder
    ).collect()
    assert [tuple(row)[:5] for row in rows] == [(None,) * 5] * kept


def test_language_filter_keeps_language_seen_only_in_held_out_fold(
    spark, folder, texts
):
    held_out_id = spark.range(1, 20).toDF("doc_id").filter(held_out()).first().doc_id
    rows = [
        (0, texts["clean"], "aa", None, None),
        (held_out_id, "καλημέρα σε όλο τον κόσμο", "el", None, None),
    ]
    filtered_df = corpus_pipeline.filter_languages(
        spark, spark.createDataFrame(rows, SCHEMA), folder
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, held_out_id]


def test_language_filter_without_labels_keeps_texts_with_letters(spark, folder):
    docs = spark.createDataFrame(
        [(1, "some words", None, None, 10), (2, "12", None, None, 2)], SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_languages(spark, docs, folder).collect()
    ] == [1]
