import random
import re
from itertools import combinations

import pytest

from stockwright.operators.similarity import find_similar_pairs
from stockwright.plans.catalogue import similar_product_names
from tests.support import read_export, collect_rows


def brute_force_similar_pairs(names):
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in sorted(names)
        if len(name) >= 3
    }
    jaccard_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    return {pair for pair in jaccard_pairs if pair[2] >= 0.8}


def assert_high_recall(actual, expected):
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_finds_near_duplicate_product_names(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    names = {
        re.sub(" +", " ", row["product_name"].lower().strip(" "))
        for row in read_export(data_dir)["products"]
    }
    assert_high_recall(
        collect_rows(similar_product_names(spark, data_dir)),
        brute_force_similar_pairs(names),
    )


@pytest.mark.parametrize("crowded_bucket", [3, 1000])
def test_distinguishes_names_with_common_prefix(spark, crowded_bucket):
    rng = random.Random(7)
    names = {
        "galvanised 🔩 hexagon bolt\n" + "".join(rng.choices("abcdef", k=6))
        for _ in range(300)
    }
    names |= {"", "ab", "aaa", "aaaa", "🔩🔩🔩", "🔩🔩🔩🔩"}
    names_df = spark.createDataFrame(
        [(name,) for name in [*names, "aaa"]], "name string"
    )
    assert_high_recall(
        collect_rows(find_similar_pairs(names_df, 0.8, crowded_bucket)),
        brute_force_similar_pairs(names),
    )
