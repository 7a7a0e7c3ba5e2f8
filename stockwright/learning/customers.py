"""Customer segmentation and product recommendations based on order history."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.money import to_money_total, coalesce_zero
from stockwright.functions.periods import (
    DateTimeLike,
    as_date,
    truncate_to_day,
    timestamp_ntz_literal,
)
from stockwright.operators.groups import (
    join_group_values,
    repartition_by_key,
    with_lookup_hint,
)
from stockwright.operators.ordering import running_count, with_window_measures
from stockwright.staging import materialize, staged

# Smoothing prior: pseudo-purchases added per customer, following the global purchase distribution.
PRIOR_PURCHASES = 8
_RANKING_BLOCK_SIZE = 4096


def segment_customers(
    customers: DataFrame, orders: DataFrame, as_of: DateTimeLike, num_segments: int
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized recency, frequency and revenue (RFM)."""
    profiles = materialize(
        orders.filter(F.col("order_date") < timestamp_ntz_literal(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(
                F.lit(as_date(as_of)), F.max(truncate_to_day("order_date"))
            ).alias("recency_days"),
            F.count("*").alias("order_count"),
            to_money_total(F.sum("order_value")).alias("revenue"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "order_count", "revenue")
    ]
    moments = profiles.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    if not any(std for _, std in moments):
        return profiles.withColumn("segment", F.lit(0))
    scaled = [
        (value - mean) / std if std else F.lit(0.0)
        for value, (mean, std) in zip(log_features, moments)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=1, maxIter=30, tol=5e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def recommend_products(purchases: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` products for each customer, excluding those already purchased.

    ``purchases`` has one row per ``customer_id`` and ``product_id``, with the ``category_id``.
    A product's score is its number of buyers, boosted by the customer's affinity for its category: how often
    they buy in it relative to all customers. If a customer has bought n products from a best-seller list, its
    top n + ``places`` entries contain enough candidates. Only those entries of the overall list and the
    customer's category lists are scored, which is exact and scales linearly with the number of purchases.
    """
    purchased = staged(purchases)
    num_purchases = max(purchased.count(), 1)
    category_key = F.coalesce(F.col("category_id").cast("string"), F.lit("none"))
    purchases_by_list = purchased.withColumn(
        "list", F.explode(F.array(category_key, F.lit("all")))
    )

    def count_by(*keys: str) -> DataFrame:
        return (
            repartition_by_key(purchases_by_list, keys, 2 * num_purchases)
            .groupBy(*keys)
            .count()
        )

    buyers = staged(count_by("list", "product_id").withColumnRenamed("count", "buyers"))
    best_sellers = staged(
        with_window_measures(
            buyers, ["list"], [-F.col("buyers"), "product_id"], rank=running_count()
        )
    )
    shares = best_sellers.groupBy("list").agg(
        (F.sum("buyers") / num_purchases).alias("share")
    )
    affinity = (
        coalesce_zero(F.when(F.col("list") != "all", F.col("count") / F.col("share")))
        / PRIOR_PURCHASES
        + 1
    )
    preferences = join_group_values(
        count_by("customer_id", "list"), shares, ["list"]
    ).select(
        "customer_id",
        "list",
        affinity.alias("liking"),
        (F.col("count") + places).alias("depth"),
    )

    # Split rank ranges into blocks across tasks to avoid skew from customers who bought much of the catalogue.
    blocks = preferences.selectExpr(
        "*", f"explode(sequence(1, depth, {_RANKING_BLOCK_SIZE})) AS start"
    )
    estimated_candidates = num_purchases * (2 + places // 2)
    ranks = repartition_by_key(
        blocks, ["customer_id", "start"], estimated_candidates
    ).selectExpr(
        "*",
        f"explode(sequence(start, least(depth, start + {_RANKING_BLOCK_SIZE - 1}))) AS rank",
    )
    candidates = ranks.join(
        with_lookup_hint(best_sellers), ["list", "rank"]
    ).withColumn("score", F.expr("buyers * liking"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        repartition_by_key(
            candidates, ["customer_id", "product_id"], estimated_candidates
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchased, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= places)
    )
