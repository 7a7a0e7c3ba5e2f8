"""Data quality jobs that validate stored and incoming rows against the declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.text import is_email, is_national_id
from stockwright.operators import constraints
from stockwright.operators.catalogue import filter_requests
from stockwright.operators.changes import LINE, ORDER, change_violations
from stockwright.operators.groups import union_by_name
from stockwright.operators.hierarchy import resolve_roots
from stockwright.plans.common import (
    save_id_high_water_mark,
    get_id_high_water_mark,
    quarantine_rejected_rows,
)
from stockwright.schema import (
    BUSINESS_TABLES,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_CHANGES,
    PRODUCT_REQUESTS,
    PRODUCTS,
    SALES_SUMMARIES,
    SUPPLIERS,
    Field,
    Table,
)
from stockwright.sources.store import Store
from stockwright.staging import materialize, run_in_background, staged

ACCEPTED_CHANGES = Table(
    "accepted_order_changes", ORDER_CHANGES.fields, ORDER_CHANGES.key
)
ACCEPTED_REQUESTS = Table(
    "accepted_product_requests", PRODUCT_REQUESTS.fields, PRODUCT_REQUESTS.key
)


def validate_emails(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate every customer, supplier and employee email against the loader's email format rule."""
    store = Store(spark, data_dir, store_dir)
    emails = union_by_name(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS record_id", "email"
        )
        for table in (CUSTOMERS, SUPPLIERS, EMPLOYEES)
    )
    return emails.withColumn("valid", is_email(F.col("email")))


def validate_national_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the length, numeric format and check digit of every employee's national ID."""
    employees = Store(spark, data_dir, store_dir).read(EMPLOYEES)
    return employees.select(
        "employee_id", "national_id", is_national_id("national_id").alias("valid")
    )


def check_columns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine incoming orders, lines and products based on not-null, length and precision constraints."""
    store = Store(spark, data_dir, store_dir)
    upserts = (
        store.read(ORDER_CHANGES)
        .filter("entity IN ('ORDER', 'LINE') AND op IN ('INSERT', 'UPDATE')")
        .distinct()
    )
    changes = materialize(upserts.withColumn("reason", change_violations()))
    add_requests = filter_requests(store.read(PRODUCT_REQUESTS), "ADD")
    violations = constraints.column_violations(PRODUCTS, ["product_name", "unit_price"])
    requests = materialize(
        add_requests.withColumn("reason", constraints.concat_reasons(violations))
    )
    with store.step():
        store.replace(ACCEPTED_CHANGES, changes.filter("reason IS NULL"))
        store.replace(ACCEPTED_REQUESTS, requests.filter("reason IS NULL"))
        quarantine_rejected_rows(
            store, "columns", (ORDER_CHANGES, changes), (PRODUCT_REQUESTS, requests)
        )
    return (
        changes.selectExpr("entity", "change_id AS source_id", "reason")
        .union(requests.selectExpr("'PRODUCT'", "request_id", "reason"))
        .selectExpr(
            "entity",
            "source_id",
            "reason IS NULL AS accepted",
            "coalesce(reason, '') AS reasons",
        )
    )


def check_unique(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reject order and line inserts whose primary key already exists in the table or earlier in the change feed."""
    store = Store(spark, data_dir, store_dir)
    feed = store.read(ORDER_CHANGES)
    orders, lines = (
        constraints.resolve_insert_conflicts(
            entity.changes(feed, "INSERT").distinct(),
            store.read(entity.table),
            entity.table,
        )
        for entity in (ORDER, LINE)
    )
    outcomes = materialize(orders.unionByName(lines))
    quarantine_rejected_rows(
        store,
        "unique",
        (
            ORDER_CHANGES,
            outcomes.withColumn("reason", F.nullif("outcome", F.lit("ACCEPTED"))),
        ),
    )
    return outcomes.select("change_id", "entity", "outcome", "winner_change_id")


def check_foreign_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every stored row whose foreign key references a missing parent row."""
    store = Store(spark, data_dir, store_dir)
    keys_by_table = {
        name: store.read(table).select(*table.key)
        for name, table in BUSINESS_TABLES.items()
    }
    return union_by_name(
        constraints.find_orphans(
            store.read(table), foreign_key, keys_by_table[foreign_key.parent]
        ).select(
            F.lit(table.name).alias("table_name"),
            F.lit(foreign_key.name).alias("column_name"),
            constraints.row_key(table).alias("row_key"),
            F.col(foreign_key.name).alias("missing_id"),
        )
        for table in (*BUSINESS_TABLES.values(), SALES_SUMMARIES)
        for foreign_key in table.foreign_keys
    )


def store_initial_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the nine business tables into the store, enforcing referential integrity, and return row counts.

    A row whose parent is missing or rejected is quarantined, so rejections cascade. Only key columns are
    joined with the parent tables; the full-width rows are joined only with the rejected keys.
    """
    store = Store(spark, data_dir, store_dir)
    source_dfs = {table: store.read(table) for table in BUSINESS_TABLES.values()}
    rejected_key_futures = {}

    def get_accepted_rows(table: Table) -> DataFrame:
        df = source_dfs[table]
        return (
            df.join(rejected_key_futures[table].result(), list(table.key), "left_anti")
            if table.foreign_keys
            else df
        )

    def find_violations(table: Table, foreign_key: Field) -> DataFrame:
        parent = BUSINESS_TABLES[foreign_key.parent]
        if parent == table:
            chains = resolve_roots(
                source_dfs[table]
                .select(*table.key, foreign_key.name)
                .toDF("id", "parent")
            )
            orphans = chains.filter("chain = 'BROKEN'").select("id").toDF(*table.key)
        else:
            orphans = constraints.find_orphans(
                source_dfs[table],
                foreign_key,
                get_accepted_rows(parent).select(*parent.key),
            )
        return orphans.select(
            *table.key, F.lit(f"{foreign_key.name}:unknown").alias("reason")
        )

    def find_rejected_keys(table: Table) -> DataFrame:
        violations = union_by_name(
            find_violations(table, foreign_key) for foreign_key in table.foreign_keys
        )
        reasons = F.array_join(F.sort_array(F.collect_list("reason")), ",")
        return staged(violations.groupBy(*table.key).agg(reasons.alias("reason")))

    for table in source_dfs:
        if table.foreign_keys:
            rejected_key_futures[table] = run_in_background(
                spark, partial(find_rejected_keys, table)
            )
    with store.step():
        save_id_high_water_mark(
            store, PRODUCTS, get_id_high_water_mark(store, PRODUCTS)
        )
        for table in source_dfs:
            store.replace(table, get_accepted_rows(table))
        rejected_rows = (
            (table, source_dfs[table].join(future.result(), list(table.key)))
            for table, future in rejected_key_futures.items()
        )
        quarantine_rejected_rows(store, "foreign_keys", *rejected_rows)

    counts = union_by_name(
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias(column))
        for table in source_dfs
        for column, df in (
            ("rows_read", source_dfs[table]),
            ("accepted", store.read(table)),
        )
    )
    return (
        counts.groupBy("table_name")
        .agg(F.sum("rows_read").alias("rows_read"), F.sum("accepted").alias("accepted"))
        .withColumn("rejected", F.col("rows_read") - F.col("accepted"))
    )
