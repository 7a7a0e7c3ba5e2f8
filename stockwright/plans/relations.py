"""Jobs that analyse relationships between rows: employee hierarchies, duplicate customers and market baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import line_amount, coalesce_zero
from stockwright.functions.text import normalize_email, normalize_phone
from stockwright.operators import baskets, hierarchy
from stockwright.operators.components import group_by_shared_keys
from stockwright.schema import CUSTOMERS, EMPLOYEES, ORDER_DETAILS, ORDER_HEADERS
from stockwright.sources.store import Store
from stockwright.staging import staged


def employee_hierarchy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each employee's management chain to its root, flagging broken chains and cycles."""
    employees = _read_employee_nodes(Store(spark, data_dir, store_dir))
    direct_report_counts = (
        employees.filter("parent <> id").groupBy(F.col("parent").alias("id")).count()
    )
    return (
        hierarchy.resolve_roots(employees)
        .join(direct_report_counts, "id", "left")
        .select(
            F.col("id").alias("employee_id"),
            "chain",
            "top_id",
            "depth",
            coalesce_zero("count").alias("direct_reports"),
        )
    )


def manager_sales_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up order counts and revenue through the management tree, returning each employee's own and team totals."""
    store = Store(spark, data_dir, store_dir)
    order_values = (
        store.read(ORDER_DETAILS)
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("value"))
    )
    sales_by_employee = (
        store.read(ORDER_HEADERS)
        .join(order_values, "order_id", "left")
        .groupBy(F.col("employee_id").alias("id"))
        .agg(F.count("*").alias("orders"), F.sum("value").alias("revenue"))
    )
    metrics = {
        "size": F.lit(1).cast("bigint"),
        "orders": coalesce_zero("orders"),
        "revenue": coalesce_zero("revenue"),
    }
    employee_totals = staged(
        _read_employee_nodes(store)
        .join(sales_by_employee, "id", "left")
        .withColumns(metrics)
    )
    team_totals = hierarchy.sum_subtrees(employee_totals, list(metrics)).toDF(
        "employee_id", "team_size", "team_orders", "team_revenue"
    )
    return (
        employee_totals.selectExpr(
            "id AS employee_id", "orders AS own_orders", "revenue AS own_revenue"
        )
        .join(team_totals, "employee_id")
        .select(
            "employee_id",
            "team_size",
            "own_orders",
            "own_revenue",
            "team_orders",
            "team_revenue",
        )
    )


def customer_duplicate_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group duplicate customers into connected components, linked transitively by shared emails or phone numbers."""
    customers = (
        Store(spark, data_dir, store_dir)
        .read(CUSTOMERS)
        .withColumnRenamed("customer_id", "id")
    )
    # Email keys always contain an @ and phone keys never do, so the two cannot collide.
    match_keys = customers.select(
        "id",
        F.explode(F.array(normalize_email("email"), normalize_phone("phone"))).alias(
            "key"
        ),
    ).dropna()
    return group_by_shared_keys(customers.select("id"), match_keys).withColumnRenamed(
        "id", "customer_id"
    )


def basket_pairs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_baskets: int = 5,
) -> DataFrame:
    """Find pairs of products that are frequently ordered together, with their confidence and lift."""
    lines = Store(spark, data_dir, store_dir).read(ORDER_DETAILS)
    return baskets.pair_association_rules(baskets.build_baskets(lines, min_baskets))


def frequent_bundles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of three or four products as candidates for product bundles."""
    lines = Store(spark, data_dir, store_dir).read(ORDER_DETAILS)
    itemsets_by_size = baskets.find_frequent_itemsets(
        baskets.build_baskets(lines, min_baskets), largest=4
    )
    product_columns = (
        F.get("products", index).alias(f"product_{letter}")
        for index, letter in enumerate("abcd")
    )
    return (
        itemsets_by_size[3]
        .union(itemsets_by_size[4])
        .select(*product_columns, "together")
    )


def _read_employee_nodes(store: Store) -> DataFrame:
    return store.read(EMPLOYEES).selectExpr("employee_id AS id", "manager_id AS parent")
