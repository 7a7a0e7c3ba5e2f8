"""Jobs that inspect delivered files and preview how the loader will handle them, without loading them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import DateTimeLike, timestamp_ntz_literal
from stockwright.operators import deliveries, loading
from stockwright.schema import (
    DELIVERIES,
    ID_TYPE,
    TIMESTAMP_TYPE,
    PRODUCTS,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources import landing, records
from stockwright.sources.records import RECORD_KEY
from stockwright.sources.store import Store
from stockwright.staging import materialize

ROUTED_RECORDS = Table(
    "routed_records",
    make_fields(
        delivery_id=ID_TYPE,
        received_at=TIMESTAMP_TYPE,
        source_name=TEXT_TYPE,
        seq=ID_TYPE,
        file_format=TEXT_TYPE,
        fields="map<string,string>",
        kinds="map<string,string>",
        entity=TEXT_TYPE,
    ),
    key=("delivery_id", "seq"),
    partition="entity",
)


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CSV cell, with the field name taken from that file's header."""
    return _explode_cells(records.parse_csv_records(_files(spark, data_dir, "csv")))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value in the JSON array files, distinguishing strings, numbers, nulls and missing keys."""
    return (
        records.parse_json_records(_files(spark, data_dir, "json"))
        .select(*RECORD_KEY, "kinds", F.explode("fields").alias("field", "value"))
        .withColumn("kind", F.expr("kinds[field]"))
        .selectExpr(
            *RECORD_KEY,
            "field",
            "kind",
            "if(kind IN ('string', 'boolean'), value, NULL) AS text_value",
            "if(kind = 'number', double(value), NULL) AS number_value",
        )
    )


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record against the product rule and report the reason for each failure."""
    return _validate(_files(spark, data_dir), loading.product_problem())


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record against the customer rule and report the reason for each failure."""
    return _validate(_files(spark, data_dir), loading.customer_problem())


def route_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify records as products, customers, employees or rejects, and write them partitioned by entity."""
    store = Store(spark, data_dir, store_dir)
    store.replace(
        ROUTED_RECORDS,
        loading.classify_records(records.parse_file_records(_files(spark, data_dir))),
    )
    return store.read(ROUTED_RECORDS).select(*RECORD_KEY, "file_format", "entity")


def apply_defaults(
    spark: SparkSession, data_dir: str, *, run_time: DateTimeLike | None = None
) -> DataFrame:
    """Fill missing count fields in product records with the table defaults, preserving explicit nulls."""
    products = loading.classify_records(
        records.parse_file_records(_files(spark, data_dir))
    ).filter(F.col("entity") == loading.PRODUCT)
    filled = loading.with_defaults(products, PRODUCTS, loading.PRODUCT_COUNT_COLUMNS)
    return filled.withColumn(
        "created_at", timestamp_ntz_literal(run_time or datetime.now())
    )


def repeat_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify byte-identical redeliveries, which would load duplicate records."""
    return deliveries.number_duplicate_files(_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each CSV header to the closest known schema and report missing or unexpected columns."""
    return deliveries.detect_header_drift(_files(spark, data_dir, "csv"))


def recover_quoted_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    landing_dir: str | None = None
) -> DataFrame:
    """Repair CSV files in which each entire line is quoted, and return the recovered cells.

    Repaired files are written as new deliveries to ``landing_dir``, which defaults to ``repaired`` in the store.
    """
    repaired = materialize(
        deliveries.unwrap_quoted_lines(_files(spark, data_dir, "csv"))
    )
    output_dir = landing_dir or Store(spark, data_dir, store_dir).folder.path(
        "repaired"
    )
    landing.write_deliveries(
        repaired.withColumn(
            "delivery_id", F.xxhash64("delivery_id", F.lit("repaired"))
        ),
        output_dir,
    )
    return _explode_cells(records.parse_csv_records(repaired))


def _files(
    spark: SparkSession, data_dir: str, file_format: str | None = None
) -> DataFrame:
    files = records.select_file_deliveries(Store(spark, data_dir).read(DELIVERIES))
    return records.filter_by_format(files, file_format) if file_format else files


def _explode_cells(csv: DataFrame) -> DataFrame:
    return csv.select(*RECORD_KEY, F.explode("fields").alias("field", "value"))


def _validate(files: DataFrame, failure_reason: Column) -> DataFrame:
    validated = records.parse_file_records(files).withColumn("reason", failure_reason)
    return validated.select(
        *RECORD_KEY, F.col("reason").isNull().alias("valid"), "reason"
    )
