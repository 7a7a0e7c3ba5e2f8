"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vé", "wü", "zy", "sch"]

_MIXED_SCRIPTS = "\ufeffİ ΟΔΟΣ ß e\u0301 😀 漢字\u00a0かな"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "\x00",
    _MIXED_SCRIPTS,
    "Same words",
    "Same words",
]


def generate_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def collect_row_counts(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())
