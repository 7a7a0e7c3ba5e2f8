import random
import re
from collections import defaultdict

import pytest

from stockwright.llm import queries
from stockwright.llm.repetition import RepetitionLimits, measure_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]

    def find_repeated_ngram_starts(n):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def get_covered_positions(starts, n):
        return {start + offset for start in starts for offset in range(n)}

    def compute_char_share(starts, n):
        return sum(
            len(words[position]) for position in get_covered_positions(starts, n)
        ) / max(word_chars, 1)

    result = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            get_covered_positions(
                [start for starts in find_repeated_ngram_starts(5) for start in starts],
                5,
            )
        ),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len(
            "".join(WORD_PATTERN.findall(" ".join(duplicate_lines)))
        )
        / max(word_chars, 1),
    }
    for n in (2, 3, 4):
        result[f"top_{n}gram_char_share"] = max(
            [
                (0, 0),
                *(
                    (len(starts), compute_char_share(starts, n))
                    for starts in find_repeated_ngram_starts(n)
                ),
            ]
        )[1]
    for n in range(5, 11):
        result[f"dup_{n}gram_char_share"] = compute_char_share(
            [start for starts in find_repeated_ngram_starts(n) for start in starts[1:]],
            n,
        )
    base_failed = len(words) < 10 or 100 * result["n_repeat_words"] > 20 * len(words)
    within_limits = all(
        result[name] <= limit for name, limit in RepetitionLimits().by_column().items()
    )
    return {
        **result,
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def collect_metrics(result):
    return [
        {
            name: value
            for name, value in row.asDict().items()
            if name not in ("doc_id", "text")
        }
        for row in collect_sorted_by_id(result)
    ]


def test_repetitive_edge_case_and_long_texts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "bé ", "😀# ", "\n", "a\n", " \n", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "go " * 500, generate_text(rng, 60_000)]
    assert collect_metrics(
        measure_repetition(create_documents_df(spark, texts))
    ) == list(map(brute_force, texts))


@pytest.mark.parametrize("fillers, failed", [(39, True), (40, False)])
def test_repeated_word_threshold_is_20_percent(spark, fillers, failed):
    text = " ".join(["a b c d e", *(f"word{n}" for n in range(fillers)), "a b c d e"])
    row = measure_repetition(create_documents_df(spark, [text])).first()
    assert (row.n_repeat_words, row.base_failed, row.kept) == (10, failed, not failed)


def test_share_limits_reject_text_that_passes_base_checks(spark):
    row = measure_repetition(
        create_documents_df(spark, [" ".join(f"click here {n}" for n in range(20))])
    ).first()
    assert not row.base_failed and not row.kept


def test_repetition_quality_matches_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, sample_dir, "documents")
        )
    ]
    assert collect_metrics(queries.repetition_quality(spark, sample_dir)) == list(
        map(brute_force, texts)
    )
