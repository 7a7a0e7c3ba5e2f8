"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.llm import queries
from stockwright.llm.secrets import find_secrets, max_window_entropy, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def by_patterns(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_patterns_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "SeCret",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "Q7Q7Q7",
        "deadbeef" * 2,
    ]
    texts = (
        ["".join(rng.choices(parts, k=40)) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["token: secret: abcdefghij"]
    )
    rows = collect_sorted_by_id(find_secrets(create_documents_df(spark, texts)))
    assert [
        [tuple(s) for s in row.secrets if "entropy" not in s.kind] for row in rows
    ] == list(map(by_patterns, texts))


def test_incremental_window_entropy_matches_brute_force(spark):
    def compute_entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(string.printable[: rng.randint(1, 94)], k=rng.randint(20, 70))
        )
        for _ in range(60)
    ]
    rows = collect_sorted_by_id(
        create_documents_df(spark, texts).withColumn(
            "peak", max_window_entropy(F.col("text"), 20)
        )
    )
    expected = [
        max(
            compute_entropy(text[start : start + 20]) for start in range(len(text) - 19)
        )
        for text in texts
    ]
    assert [row.peak for row in rows] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_and_allowlist_suppresses_only_entropy_matches(
    spark,
):
    key = "q8Zr3LxV0nTb7KpW2mYc9HdF5sJg"
    cases = {
        f"é {key}.": [("entropy_base64", 2, 30)],
        f"{'z' * 200}{key}": [("entropy_base64", 0, 228)],
        "id 9F3A7C1E5B2D8046AC71E9B3": [("entropy_hex", 3, 27)],
        f"sha512-{key}": [],
        f"EXAMPLE{key}": [],
        "3f2b8c1e-9a4d-4e7b-b5c6-0d1a2f3e4c59": [],
        "TheQuickBrownFoxJumpsOverTheLazyDog": [],
        "1a" * 15: [],
        "password=example1": [("assign", 0, 17)],
    }
    assert {
        row.text: list(map(tuple, row.secrets))
        for row in find_secrets(create_documents_df(spark, list(cases))).collect()
    } == cases


def test_fully_redacts_random_keys_in_various_formats(spark):
    rng = random.Random(3)
    base36_chars = string.ascii_lowercase + string.digits
    base64_chars = string.ascii_letters + string.digits + "+/"
    key_formats = [("", base36_chars, length) for length in (16, 24, 32, 40)]
    key_formats += [
        ("", base64_chars, 22),
        ("", base64_chars, 24),
        ("ASIA", string.ascii_uppercase + "234567", 16),
    ]
    key_formats += [("", string.ascii_letters, 32), ("", string.ascii_lowercase, 40)]
    keys = [
        prefix + "".join(rng.choices(alphabet, k=size))
        for prefix, alphabet, size in key_formats
        for _ in range(300)
    ]
    rows = redact_secrets(
        create_documents_df(spark, [f"use {key}." for key in keys])
    ).collect()
    miss_counts = Counter(
        key_formats[row.doc_id // 300] for row in rows if row.text != "use [REDACTED]."
    )
    assert {
        key_format: count
        for key_format, count in miss_counts.items()
        if count > 0.05 * 300
    } == {}


def test_does_not_flag_long_words_identifiers_or_paths(spark):
    texts = [
        "Geschwindigkeitsbegrenzung Herbstzeitlosenblatt uncopyrightables anticonstitutionnellement",
        "getElementsByTagName XMLHttpRequestUpload decodeBase64String HTTPSConnectionPool",
        "DEFAULT_MAX_RETRY_COUNT /usr/lib/x86_64-linux-gnu how-to-read-a-csv-file-2024",
        "2024-12-31T23:59:58 4929173650284719",
        "getValue" * 20_000,
    ]
    assert [
        row.secrets
        for row in collect_sorted_by_id(find_secrets(create_documents_df(spark, texts)))
    ] == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"\ufeff😀 token = '{'c0ffee12' * 4}'\ufeff and AKIA{'Q7' * 8}": "\ufeff😀 [REDACTED]'\ufeff and [REDACTED]",
        "passwd:hunter22 é": "[REDACTED] é",
        "nothing here": "nothing here",
        None: None,
    }
    assert [
        row.text
        for row in collect_sorted_by_id(
            redact_secrets(create_documents_df(spark, list(cases)))
        )
    ] == list(cases.values())


def test_redacts_long_text_with_many_secrets(spark):
    text = "é secret=abcd1234 " * 50_000
    row = redact_secrets(create_documents_df(spark, [text])).first()
    assert (
        list(map(tuple, row.secrets)) == by_patterns(text)
        and row.text == "é [REDACTED] " * 50_000
    )


def test_secret_scan_matches_brute_force(spark, corpus_dir, corpus):
    for row, text in zip(
        collect_sorted_by_id(queries.secret_scan(spark, corpus_dir)),
        corpus["text"],
        strict=True,
    ):
        spans = [":".join(map(str, span)) for span in by_patterns(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert set(spans) <= set(row.spans.split(","))
