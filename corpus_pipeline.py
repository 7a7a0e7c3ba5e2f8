"""Turn raw documents into token ids for training: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns. Every stage accepts null and duplicate ids, duplicate rows and extra columns, and
returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import bpe
from stockwright.llm.decontamination import decontaminate
from stockwright.llm.frames import materialize_and_free_shuffle
from stockwright.llm.language import LanguageModel, identify_languages
from stockwright.llm.queries import load_vocabulary, read_documents, read_table
from stockwright.llm.secrets import redact_secrets
from stockwright.llm.simhash import drop_near_duplicates
from stockwright.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Drops null texts, texts without letters, unknown scripts and evenly mixed languages. If there are no labels to
    train on, languages cannot be identified, so every text containing a letter is kept.
    """
    model = LanguageModel.fit(docs)
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return _apply_text_operator(
        docs, lambda texts: identify_languages(texts, model).filter(is_accepted)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them. Null texts are kept."""
    return _apply_text_operator(
        docs, lambda texts: decontaminate(texts, read_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens. No documents are dropped."""
    return _apply_text_operator(docs, redact_secrets)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, replacing existing columns with those names. A null text has no tokens."""
    return bpe.encode(docs, load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may drop rows or rewrite ``text``, and update ``n_chars`` for changed texts.

    The input columns are packed into a struct so that the operator cannot overwrite them.
    """
    result = operator(docs.select("text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.expr("text <> row.text"), length).otherwise(F.col("row.n_chars")),
        )
    return result.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
