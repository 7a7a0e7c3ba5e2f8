"""Product category classification from the words in product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.groups import join_group_values, argmax
from stockwright.staging import staged

# Pseudocount added to each word's total frequency to down-weight rare words.
SMOOTHING = 3
# Votes are scaled to integers so that their sums do not depend on summation order.
VOTE_SCALE = 10**9


def suggest_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``suggested_category_id`` and ``confidence`` to ``products``, using the labelled ``training`` rows.

    Each word votes for the categories it appears in, weighted by the square of each category's share of its
    occurrences. A word specific to one category therefore outweighs many words spread across all categories.
    Names with no known words fall back to the most frequent category.
    """
    word_counts = staged(
        training.select("category_id", _words().alias("word"))
        .groupBy("word", "category_id")
        .count()
    )
    share = F.col("count") / (F.col("total") + SMOOTHING)
    model = staged(
        join_group_values(
            word_counts,
            word_counts.groupBy("word").agg(F.sum("count").alias("total")),
            ["word"],
        ).select(
            "word", "category_id", F.ceil(share * share * VOTE_SCALE).alias("vote")
        )
    )
    suggestions = (
        products.select("product_id", _words().alias("word"))
        .join(model, "word")
        .groupBy("product_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(*_top_category_aggregates())
    )
    fallback = (
        training.groupBy("category_id")
        .agg(F.count("*").alias("votes"))
        .agg(*_top_category_aggregates())
        .first()
    )
    return products.join(suggestions, "product_id", "left").withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in fallback.asDict().items()
        }
    )


def _words() -> Column:
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
        )
    )


def _top_category_aggregates() -> list[Column]:
    return [
        argmax("category_id", "votes").alias("suggested_category_id"),
        (F.max("votes") / F.sum("votes")).alias("confidence"),
    ]
