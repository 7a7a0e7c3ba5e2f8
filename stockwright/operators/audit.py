"""Build rows for the operation log and the archive of deleted products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.schema import (
    INVENTORY,
    OPERATION_LOGS,
    ORDER_CHANGES,
    PRODUCT_REQUESTS,
    PRODUCTS,
    Table,
)

ARCHIVED_COLUMNS = ("product_id", "product_name", "unit_price", "units_in_stock")


def request_entries(judged: DataFrame, source: Table = PRODUCT_REQUESTS) -> DataFrame:
    """Build an audit log entry for each successful catalogue request."""
    operation = F.when(F.col("op").isin("ADD", "RESTORE"), "INSERT").otherwise(
        F.col("op")
    )
    successful_requests = judged.filter(F.col("status") == "OK")
    return _build_audit_entries(
        successful_requests,
        PRODUCTS,
        operation,
        source,
        "requested_at",
        F.col("product_id"),
        F.lit(None),
    )


def build_movement_entries(movements: DataFrame) -> DataFrame:
    message = F.lit("Stock reduced automatically for an order line")
    return _build_audit_entries(
        movements,
        INVENTORY,
        F.lit("UPDATE"),
        ORDER_CHANGES,
        "changed_at",
        F.col("product_id"),
        message,
    )


def build_unbooked_entries(movements: DataFrame) -> DataFrame:
    message = F.lit("Stock could not be updated: there is no warehouse")
    return _build_audit_entries(
        movements,
        INVENTORY,
        F.lit("ERROR"),
        ORDER_CHANGES,
        "changed_at",
        F.lit(None),
        message,
    )


def build_alert_entries(alerts: DataFrame) -> DataFrame:
    message = F.concat(
        F.lit("Stock is at or below the reorder level: "),
        F.col("stock_after").cast("string"),
    )
    return _build_audit_entries(
        alerts,
        INVENTORY,
        F.lit("ALERT"),
        ORDER_CHANGES,
        "changed_at",
        F.col("product_id"),
        message,
    )


def build_failure_entry(
    spark: SparkSession, table: Table, error: Exception
) -> DataFrame:
    """Build an error entry for a failed update of ``table``. Failures have no source row, so each is a new event."""
    message = f"{type(error).__name__}: {error}"[
        : OPERATION_LOGS.field("additional_info").max_length
    ]
    return spark.range(1, numPartitions=1).select(
        F.lit(table.name).alias("table_name"),
        F.lit("ERROR").alias("operation_type"),
        F.lit(None).cast("string").alias("source_table"),
        F.lit(None).cast("bigint").alias("source_id"),
        F.current_user().alias("user_name"),
        F.lit(message).alias("additional_info"),
    )


def build_archive_rows(judged: DataFrame, products: DataFrame) -> DataFrame:
    """Build an archive row with a JSON snapshot of each product deleted by a request. Null fields are included."""
    deletions = judged.filter("op = 'DELETE' AND status = 'OK'").select(
        "product_id", "requested_at", "user_name"
    )
    return products.join(deletions, "product_id").select(
        F.lit(PRODUCTS.name).alias("table_name"),
        F.col("product_id").alias("record_id"),
        F.to_json(F.struct(*ARCHIVED_COLUMNS), {"ignoreNullFields": "false"}).alias(
            "record_data"
        ),
        F.col("requested_at").alias("deletion_date"),
        F.col("user_name").alias("deleted_by"),
    )


def parse_archived_product() -> Column:
    """Parse an archive row's JSON snapshot into a struct with the product table's column types."""
    return F.from_json(
        "record_data",
        ", ".join(f"{name} {PRODUCTS.field(name).type}" for name in ARCHIVED_COLUMNS),
    )


def _build_audit_entries(
    df: DataFrame,
    table: Table,
    operation: Column,
    source: Table,
    timestamp_col: str,
    record_id: Column,
    message: Column,
) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        operation.alias("operation_type"),
        F.lit(source.name).alias("source_table"),
        F.col(source.key[0]).alias("source_id"),
        record_id.cast("bigint").alias("record_id"),
        F.col(timestamp_col).alias("operation_date"),
        "user_name",
        message.cast("string").alias("additional_info"),
    )
