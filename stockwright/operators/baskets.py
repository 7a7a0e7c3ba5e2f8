"""Exact, level-wise frequent itemset mining over order baskets.

Each row of ``holdings`` is an occurrence ``(order_id, stem, item)``: the order contains the frequent
itemset made of the prefix ``stem`` plus ``item``. Two occurrences with the same order and prefix
generate a candidate that is one product larger. Items are sorted by ascending support, so a best
seller is never a prefix with many extensions.

A wide basket would generate far too many candidates. However, an itemset with a support of at least n
must occur in a basket outside the n - 1 widest of any of its items. Those baskets can be deferred for
that item (the ``aside`` column) and used only to complete the support counts of other baskets' candidates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.operators.groups import (
    repartition_by_key,
    with_lookup_hint,
    salted_join,
)
from stockwright.staging import estimate_row_count, staged

# A basket with more products than this is never collected into a single row.
WIDE_BASKET_THRESHOLD = 256

_ITEMSET_COLUMNS = ["stem", "first", "second"]


@dataclass(frozen=True)
class Baskets:
    """Order baskets, filtered to the products that meet the minimum support count ``min_baskets``."""

    holdings: DataFrame
    product_counts: DataFrame
    wide_orders: DataFrame | None
    count: int
    min_baskets: int
    wide_basket: int
    expected_pairs: int


def build_baskets(
    lines: DataFrame, min_baskets: int, wide_threshold: int = WIDE_BASKET_THRESHOLD
) -> Baskets:
    """Build one basket per order from its lines with a positive quantity."""
    items = lines.filter("quantity > 0").select("order_id", "product_id")
    product_counts = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    product_counts = staged(product_counts.filter(F.col("baskets") >= min_baskets))
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    is_wide = F.col("size") > wide_threshold
    pairs_in_basket = F.ceil(F.col("size") * F.least("size", F.lit(wide_threshold)) / 2)
    basket_count, wide_count, expected_pairs = basket_sizes.agg(
        F.count("*"), F.count_if(is_wide), F.sum(pairs_in_basket)
    ).first()
    # Avoid a literal: Spark drops constants from grouping keys but not from partitioning keys, and would shuffle twice.
    empty_prefix = F.slice(F.array("product_id"), 1, 0).cast("array<bigint>")
    occurrences = items.join(with_lookup_hint(product_counts), "product_id").select(
        "order_id",
        empty_prefix.alias("stem"),
        F.struct("baskets", "product_id").alias("item"),
    )
    wide_orders = staged(basket_sizes.filter(is_wide)) if wide_count else None
    return Baskets(
        occurrences,
        product_counts,
        wide_orders,
        basket_count,
        min_baskets,
        wide_threshold,
        expected_pairs or 0,
    )


def find_frequent_itemsets(baskets: Baskets, largest: int) -> dict[int, DataFrame]:
    """Return frequent itemsets by size, from 2 to ``largest``, as sorted ``products`` and support count ``together``."""
    itemsets_by_size = {}
    occurrences = baskets.holdings
    for size in range(2, largest + 1):
        frequent_itemsets, extended_occurrences = _extend_itemsets(occurrences, baskets)
        products = F.sort_array(F.concat("stem", F.array("first", "second.product_id")))
        itemsets_by_size[size] = frequent_itemsets.select(
            products.alias("products"), "together"
        )
        if size < largest:
            occurrences = staged(
                extended_occurrences.selectExpr(
                    "order_id", "array_append(stem, first) AS stem", "second AS item"
                )
            )
    return itemsets_by_size


def pair_association_rules(baskets: Baskets) -> DataFrame:
    """Return the frequent pairs with their confidence in both directions and their lift."""
    pairs = find_frequent_itemsets(baskets, 2)[2].selectExpr(
        "products[0] AS product_a", "products[1] AS product_b", "together"
    )
    support_count = F.col("together").cast("double")
    return (
        pairs.join(baskets.product_counts.toDF("product_a", "orders_a"), "product_a")
        .join(baskets.product_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "together",
            "orders_a",
            "orders_b",
            (support_count / F.col("orders_a")).alias("confidence_ab"),
            (support_count / F.col("orders_b")).alias("confidence_ba"),
            (
                support_count
                * baskets.count
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


def _extend_itemsets(
    occurrences: DataFrame, baskets: Baskets
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent itemsets of the next size and the orders that contain each of them."""
    has_min_support = F.col("together") >= baskets.min_baskets
    estimated_rows = max(baskets.expected_pairs, estimate_row_count(occurrences))
    if baskets.wide_orders is None:
        candidates = _narrow_basket_candidates(occurrences, estimated_rows)
        frequent_itemsets = staged(
            repartition_by_key(candidates, _ITEMSET_COLUMNS, estimated_rows)
            .groupBy(*_ITEMSET_COLUMNS)
            .agg(F.count("*").alias("together"))
            .filter(has_min_support)
        )
        return frequent_itemsets, candidates.join(
            with_lookup_hint(frequent_itemsets), _ITEMSET_COLUMNS, "left_semi"
        )

    wide_occurrences = staged(occurrences.join(baskets.wide_orders, "order_id"))
    deferred_orders = staged(_widest_orders(wide_occurrences, baskets.min_baskets - 1))
    candidates = _narrow_basket_candidates(
        occurrences.join(baskets.wide_orders, "order_id", "left_anti"), estimated_rows
    ).unionByName(
        _wide_basket_candidates(wide_occurrences, deferred_orders, baskets.wide_basket)
    )
    frequent_itemsets = staged(
        repartition_by_key(candidates, _ITEMSET_COLUMNS, estimated_rows)
        .groupBy(*_ITEMSET_COLUMNS)
        .count()
        .join(
            deferred_orders.selectExpr(
                "stem", "item.product_id AS first", "aside AS first_aside"
            ),
            ["stem", "first"],
            "left",
        )
        .join(
            deferred_orders.selectExpr(
                "stem", "item AS second", "aside AS second_aside"
            ),
            ["stem", "second"],
            "left",
        )
        .withColumn("both_aside", F.array_intersect("first_aside", "second_aside"))
        .selectExpr(
            *_ITEMSET_COLUMNS,
            "both_aside",
            "count + coalesce(array_size(both_aside), 0) AS together"
        )
        .filter(has_min_support)
    )
    deferred_occurrences = frequent_itemsets.select(
        *_ITEMSET_COLUMNS, F.explode("both_aside").alias("order_id")
    )
    return frequent_itemsets, candidates.join(
        with_lookup_hint(frequent_itemsets), _ITEMSET_COLUMNS, "left_semi"
    ).unionByName(deferred_occurrences)


def _narrow_basket_candidates(occurrences: DataFrame, estimated_rows: int) -> DataFrame:
    return (
        repartition_by_key(occurrences, ["order_id", "stem"], estimated_rows)
        .groupBy("order_id", "stem")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("*", "posexplode(items.product_id) AS (index, first)")
        .selectExpr(
            "order_id",
            "stem",
            "first",
            "explode(slice(items, index + 2, size(items))) AS second",
        )
    )


def _widest_orders(wide_occurrences: DataFrame, top_n: int) -> DataFrame:
    size_desc_window = Window.partitionBy("stem", "item").orderBy(
        F.desc("size"), "order_id"
    )
    return (
        wide_occurrences.withColumn("place", F.row_number().over(size_desc_window))
        .filter(F.col("place") <= top_n)
        .groupBy("stem", "item")
        .agg(F.collect_list("order_id").alias("aside"))
    )


def _wide_basket_candidates(
    wide_occurrences: DataFrame, deferred_orders: DataFrame, block_size: int
) -> DataFrame:
    """Generate each item pair in a wide basket once, unless the basket is deferred for both items."""
    flagged = wide_occurrences.join(
        deferred_orders, ["stem", "item"], "left"
    ).withColumn("is_aside", F.expr("array_contains(aside, order_id) IS TRUE"))
    active_items = flagged.filter("NOT is_aside").select(
        "order_id", "stem", "size", "item"
    )
    partner_items = flagged.selectExpr(
        "order_id", "stem", "size", "item AS partner", "is_aside"
    )
    return (
        salted_join(
            active_items, partner_items, ["order_id", "stem"], "partner", block_size
        )
        .filter("is_aside OR item < partner")
        .selectExpr(
            "order_id",
            "stem",
            "least(item, partner).product_id AS first",
            "greatest(item, partner) AS second",
        )
    )
