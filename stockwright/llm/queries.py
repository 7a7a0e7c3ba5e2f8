"""Jobs that each run one corpus operator over a directory of Parquet tables and return one row per input row.

Large results are reported as lowercase hex SHA-256 digests, so that reports stay small and can be compared across
runs. The underlying operators return the full texts, spans and IDs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import bpe, secrets, urls
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.language import LanguageModel, identify_languages
from stockwright.llm.licenses import find_licenses
from stockwright.llm.repeats import remove_repeats
from stockwright.llm.repetition import measure_repetition
from stockwright.llm.simhash import find_near_duplicates
from stockwright.llm.toxicity import ToxicityModel, score_toxicity
from stockwright.sources.folders import Folder
from stockwright.staging import parallelism

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``. A single file is repartitioned, as it may be one row group that only one task can read."""
    docs = read_table(spark, folder, "documents")
    is_single_file = Folder(spark, str(folder)).is_file("documents.parquet")
    return docs.repartition(parallelism(spark), "doc_id") if is_single_file else docs


def held_out() -> Column:
    """Flag the holdout set: the third of all documents whose labels are reserved for evaluation, not training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def load_vocabulary(tokenizer: str | None = None) -> bpe.Vocabulary:
    """Read a tokenizer file; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    if not tokenizer and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return bpe.Vocabulary.load(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, *, min_length: int = 400
) -> DataFrame:
    """Remove all long substrings that occur more than once in the corpus, and report what remains of each document."""
    return remove_repeats(_read_texts(spark, data_dir), min_length).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items they match."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report the token count and digests of the token IDs and decoded text."""
    return bpe.encode_and_decode(
        _read_texts(spark, data_dir), load_vocabulary(tokenizer)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, *, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum ID in its near-duplicate cluster."""
    return find_near_duplicates(_read_texts(spark, data_dir), shingle, radius).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identification model on the training split, and predict the language of all documents."""
    model = LanguageModel.fit(read_documents(spark, data_dir).filter(~held_out()))
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id",
        held_out(),
        "lang_pred",
        "score",
        _format_spans(F.col("lang_spans"), "lang").alias("spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document. ``base_sha256`` covers only the regex pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secrets.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        F.sha2(
            _format_spans(filter_by_kind(*secrets.SECRET_PATTERNS), "kind"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their most restrictive category, and the supporting evidence."""
    return find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        _array_size(F.col("licenses")).alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Fit a weakly supervised toxicity model on the training split, and score all documents."""
    texts = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(texts.filter(~held_out()), labels.filter(~held_out()))
    return score_toxicity(texts, model, threshold).select(
        "doc_id", held_out(), "score", "predicted"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(_read_texts(spark, data_dir)).drop("text")


def url_filter(
    spark: SparkSession, data_dir: str, *, rules: str | None = None
) -> DataFrame:
    """Evaluate each page URL against the Parquet table ``rules``, or the built-in rules if none is given."""
    default_rules = urls.build_rule_table(
        spark, SITE_RULES, dict.fromkeys(urls.BLOCKED_PATTERNS, "block")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    evaluated_pages = urls.filter_urls(
        pages, spark.read.parquet(rules) if rules else default_rules
    )
    return evaluated_pages.select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _format_spans(spans: Column, label: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
