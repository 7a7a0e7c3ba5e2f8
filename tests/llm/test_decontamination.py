import hashlib
import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from stockwright.llm import queries
from stockwright.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)


def words_of(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(texts, items, window, item_coverage=1):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        words = words_of(item)
        size = min(window, math.ceil(item_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram[words[start : start + size]].add(item_id)
    results = []
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def longest_match(text, items):
    words = words_of(text)
    normalised_items = [f" {' '.join(words_of(item))} " for _, item in items]
    spans = [(i, j) for j in range(len(words) + 1) for i in range(j)]
    return max(
        [
            0,
            *(
                j - i
                for i, j in spans
                if any(f" {' '.join(words[i:j])} " in item for item in normalised_items)
            ),
        ]
    )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "window, options",
    [(1, {}), (4, {}), (10, {}), (5, {"shard_bytes": 120, "shards_per_pass": 2})],
)
def test_overlapping_items_with_small_vocabulary_match_brute_force(
    spark, window, options
):
    rng = random.Random(window)

    def generate_sentence(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B", "b,", "é", "É"], k=rng.randint(min_words, max_words))
        )

    items = [(n, generate_sentence(3, 25)) for n in range(14)] + [
        (3, "a a"),
        (None, "x"),
        (20, None),
        (21, "?!"),
    ]
    texts = [
        f"{generate_sentence(0, 30)} new {rng.choice(items[:14])[1]} {generate_sentence(0, 9)}"
        for _ in range(40)
    ] + EDGE_CASE_TEXTS
    rows = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            window,
            **options,
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in rows
    ] == brute_force_contamination(texts, items, window)
    assert [row.longest_match for row in rows] == [
        longest_match(text, items) for text in texts
    ]


@pytest.mark.parametrize("share", [Fraction(7, 10), Fraction(1, 3)])
def test_flags_ngrams_meeting_item_coverage_threshold(spark, share):
    rng = random.Random(2)
    items = [
        (size, " ".join(rng.choices("abcdefgh", k=size))) for size in (0, *range(5, 35))
    ] + [(None, None)]
    excerpts = [
        item.split()[rng.randrange(3) :][: rng.randint(1, 12)]
        for _, item in items[:-1] * 2
    ]
    texts = [f"new {' '.join(excerpt)} new" for excerpt in excerpts] + EDGE_CASE_TEXTS
    result = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        item_coverage=float(share),
    )
    expected = brute_force_contamination(texts, items, 10, share)
    assert expected != brute_force_contamination(texts, items, 10)
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in collect_sorted_by_id(result)
    ] == expected


def test_removes_partial_match_of_short_item_when_item_coverage_is_set(spark):
    docs = create_documents_df(spark, ["a b c d one two three e"])
    items = create_benchmark_df(spark, [(1, "one two three four")])
    assert decontaminate(docs, items).first().text == "a b c d one two three e"
    assert decontaminate(docs, items, item_coverage=0.75).first().text == "a b c d \n e"


def test_finds_long_item_at_end_of_long_text(spark):
    rng = random.Random(1)
    item = generate_text(rng, 700)
    (row,) = find_contamination(
        create_documents_df(spark, [f"{generate_text(rng, 300_000)} 1 {item}"]),
        create_benchmark_df(spark, [(1, item)]),
    ).collect()
    assert (
        row.n_hit,
        row.longest_match,
        row.text[row.hit_spans[0].start : row.hit_spans[0].end],
    ) == (700, 700, item)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    items = create_benchmark_df(spark, [(1, "One two three four")])
    texts = [
        "😀 été a b (ONE two, three) c d",
        "one two three four x",
        "one two and three four",
        None,
    ]
    rows = collect_sorted_by_id(
        decontaminate(create_documents_df(spark, texts), items, window=3)
    )
    assert [(row.doc_id, row.text) for row in rows] == [
        (0, "😀 été a b (\n) c d"),
        (2, texts[2]),
        (3, None),
    ]


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_empty_benchmark_produces_no_matches(spark, items):
    (row,) = find_contamination(
        create_documents_df(spark, ["some words"]), create_benchmark_df(spark, items)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.hit_spans) == (2, 0, [], [])


def test_decontamination_report_matches_brute_force(spark, corpus_dir, corpus):
    items = (
        queries.read_table(spark, corpus_dir, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in brute_force_contamination(corpus["text"], items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert [
        tuple(row)[1:6]
        for row in collect_sorted_by_id(
            queries.benchmark_decontamination(spark, corpus_dir)
        )
    ] == expected
