import random
from collections import Counter
from itertools import combinations

import pytest

from stockwright.operators.baskets import build_baskets, find_frequent_itemsets
from tests.support import collect_rows


@pytest.mark.parametrize("wide_basket", [6, 100])
def test_itemset_counts_are_exact_for_any_basket_size(spark, wide_basket):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(18), size))
        for size in [18, 15, 14, 12, 12, 9, 8, 7] + [4, 5, 6] * 15
    ]
    lines = [
        (order_id, product_id, 1)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return_lines = [(order_id, 99, -1) for order_id in range(len(baskets))]
    lines_df = spark.createDataFrame(
        lines + return_lines, "order_id bigint, product_id bigint, quantity int"
    )

    for size, itemsets_df in find_frequent_itemsets(
        build_baskets(lines_df, 4, wide_basket), largest=4
    ).items():
        counts = Counter(
            itemset for basket in baskets for itemset in combinations(basket, size)
        )
        assert collect_rows(itemsets_df) == sorted(
            (list(itemset), count) for itemset, count in counts.items() if count >= 4
        )


def test_large_baskets_are_not_exploded_into_pairs(spark):
    """Enumerating all pairs in the four large baskets would produce five billion rows."""
    products_df = spark.range(50_000)
    large_orders_df = products_df.selectExpr(
        "explode(array(-1, -2, -3, -4)) AS order_id", "id AS product_id"
    )
    two_item_orders_df = products_df.selectExpr(
        "id DIV 2 AS order_id", "id AS product_id"
    )
    pairs_df = find_frequent_itemsets(
        build_baskets(
            large_orders_df.union(two_item_orders_df).selectExpr("*", "1 AS quantity"),
            5,
        ),
        largest=2,
    )[2]
    assert collect_rows(pairs_df) == [
        ([product_id, product_id + 1], 5) for product_id in range(0, 50_000, 2)
    ]
