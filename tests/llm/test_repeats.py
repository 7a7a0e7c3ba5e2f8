import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockwright.llm import bwt, queries
from stockwright.llm.arrays import sizes_to_bounds
from stockwright.llm.repeats import _RepeatFinder, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)


def brute_force_remove_repeats(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                len(data),
                sum(removed_mask),
                spans,
                bytes(b for b, is_removed in zip(data, removed_mask) if not is_removed),
            )
        )
    return results


def collect_results(result):
    return [
        (
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept),
        )
        for row in collect_sorted_by_id(result)
    ]


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_sorts_suffixes_across_file_blocks(tmp_path, monkeypatch, alphabet):
    monkeypatch.setattr(bwt, "_BLOCK_ROWS", 7)
    rng = random.Random(alphabet)
    strings = [
        [rng.randint(1, alphabet) for _ in range(rng.randint(1, 20))] for _ in range(15)
    ]
    bounds = sizes_to_bounds([len(string) for string in strings])
    expected = sorted(
        (string[i:], start + i)
        for string, start in zip(strings, bounds)
        for i in range(len(string))
    )
    suffix_array, lcp_array = bwt.sort_suffixes(
        np.concatenate(strings), bounds, tmp_path.as_uri()
    )
    assert suffix_array.tolist() == [position for _, position in expected]
    assert lcp_array.tolist() == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(expected, expected[1:])
        ),
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length", [1, 6, 13, 21])
def test_short_windows_on_two_letter_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aé", [4, 1], k=rng.randint(0, 90))) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    assert collect_results(
        remove_repeats(create_documents_df(spark, texts), length, collection_bytes=300)
    ) == brute_force_remove_repeats(texts, length)


def test_repeat_length_boundary_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, repeated_text = (
        generate_text(rng, 200, "abcdefg")[:size] for size in (400, 399, 500, 450)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text[:250],
        split_text[250:],
        split_text,
    ]
    texts += [
        f"{repeated_text}|{repeated_text}",
        "z" * 400,
        "y" * 401,
        generate_text(rng, 30_000) + at_threshold + generate_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    result = collect_results(remove_repeats(create_documents_df(spark, texts)))
    assert [n_removed for _, n_removed, _, _ in result[:11]] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        900,
        0,
        401,
        400,
    ]
    assert result == brute_force_remove_repeats(texts, 400)


def test_splitting_skewed_anchors_preserves_all_repeats(spark):
    rng = random.Random(2)
    shared_text = generate_text(rng, 70, "abcdefg")[:92]
    texts = [
        generate_text(rng, 9, "ab") + shared_text + generate_text(rng, 9, "ab")
        for _ in range(150)
    ]
    assert collect_results(
        remove_repeats(create_documents_df(spark, texts), 100, crowd=3)
    ) == brute_force_remove_repeats(texts, 100)


def test_near_duplicates_do_not_produce_one_segment_per_window(spark, tmp_path):
    rng = random.Random(4)
    base_text = generate_text(rng, 200, "abcdefg")[:300]
    texts = [
        base_text[:position] + letter + base_text[position + 1 :]
        for position in range(0, 300, 5)
        for letter in "XY"
    ]
    rows = [(text.encode(), str(index).encode(), 1) for index, text in enumerate(texts)]
    texts_df = spark.createDataFrame(rows, "data binary, key binary, copies bigint")
    finder = _RepeatFinder(100, 2, 1 << 20, tmp_path.as_uri())
    assert (
        finder.stretches(texts_df, [33, 94, 100]).count()
        <= 2 * finder._places(texts_df, 33).count()
    )


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    rng = random.Random(3)
    duplicate_text, first, second = (generate_text(rng, 100) for _ in range(3))
    result = remove_repeats(
        create_documents_df(
            spark, [duplicate_text, duplicate_text, first, second], [7, 7, 7, None]
        )
    ).collect()
    assert Counter((row.text, row.n_removed > 0) for row in result) == {
        (duplicate_text, True): 2,
        (first, False): 1,
        (second, False): 1,
    }


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, sample_dir, "documents")
        )
    ]
    expected = [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in brute_force_remove_repeats(
            texts, 400
        )
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.suffix_array_dedup(spark, sample_dir))
    ] == expected
