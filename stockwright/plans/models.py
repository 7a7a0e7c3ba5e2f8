"""Jobs that train models on historical data. Those with a ``cutoff`` hold out later data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import DateTimeLike, timestamp_ntz_literal
from stockwright.learning import categories, customers, demand, shipping
from stockwright.operators.constraints import with_parent_exists
from stockwright.operators.groups import repartition_by_key, with_lookup_hint
from stockwright.plans.common import (
    read_dated_lines,
    read_product_names,
    read_valued_orders,
)
from stockwright.schema import (
    CUSTOMERS,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
)
from stockwright.sources.store import Store


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: DateTimeLike,
    weeks: int = 13
) -> DataFrame:
    """Forecast weekly demand per category from ``cutoff`` onward, alongside actual sales and a constant baseline."""
    store = Store(spark, data_dir, store_dir)
    return demand.forecast_demand(
        read_dated_lines(store), read_product_names(store), cutoff, weeks
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    store = Store(spark, data_dir, store_dir)
    return demand.price_elasticity(store.read(ORDER_DETAILS), read_product_names(store))


def category_suggestions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: DateTimeLike
) -> DataFrame:
    """Train on the names of labelled products created before ``cutoff`` and predict a category for the rest."""
    store = Store(spark, data_dir, store_dir)
    category_ids = store.read(PRODUCT_CATEGORIES).select("category_id")
    products = with_parent_exists(
        store.read(PRODUCTS), "category_id", category_ids, "labelled"
    )
    is_training = (
        F.col("labelled") & (F.col("created_at") < timestamp_ntz_literal(cutoff))
    ).eqNullSafe(True)
    products_to_score = products.filter(~is_training).selectExpr(
        "product_id",
        "product_name",
        "if(labelled, category_id, NULL) AS actual_category_id",
    )
    return categories.suggest_categories(
        products.filter(is_training), products_to_score
    ).drop("product_name")


def late_shipment_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: DateTimeLike
) -> DataFrame:
    """Predict the risk of shipping after the required date for orders placed on or after ``cutoff``."""
    return shipping.predict_late_shipment_risk(
        Store(spark, data_dir, store_dir).read(ORDER_HEADERS), cutoff
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: DateTimeLike | None = None,
    segments: int = 5
) -> DataFrame:
    """Cluster customers by the recency, frequency and monetary value (RFM) of their orders before ``today``."""
    store = Store(spark, data_dir, store_dir)
    orders = read_valued_orders(store)
    return customers.segment_customers(
        store.read(CUSTOMERS), orders, today or date.today(), segments
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: DateTimeLike,
    places: int = 10
) -> DataFrame:
    """Recommend products each customer has not yet bought, based on purchases before ``cutoff``."""
    store = Store(spark, data_dir, store_dir)
    customer_products = read_dated_lines(store, "customer_id", end=cutoff).select(
        "customer_id", "product_id"
    )
    purchases = (
        repartition_by_key(customer_products, customer_products.columns)
        .distinct()
        .join(store.read(CUSTOMERS), "customer_id", "left_semi")
        .join(
            with_lookup_hint(store.read(PRODUCTS).select("product_id", "category_id")),
            "product_id",
        )
    )
    return customers.recommend_products(purchases, places)
