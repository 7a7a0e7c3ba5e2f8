"""Restore deleted products from archived row images, and reprocess quarantined rows with late-arriving parents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.parsing import parse_decimal
from stockwright.operators.catalogue import REQUEST_ORDER
from stockwright.operators.constraints import column_violations, with_parent_exists
from stockwright.operators.groups import join_group_values, get_latest_per_group
from stockwright.operators.loading import has, kind, text
from stockwright.operators.ordering import with_row_numbers
from stockwright.schema import INVENTORY, MONEY_TYPE, PRODUCTS, QUANTITY_TYPE
from stockwright.sources.records import parse_json_records
from stockwright.staging import staged

RESTORED_COLUMNS = ("archive_id", "product_name", "unit_price", "units_in_stock")
LOADED = "LOADED"

_QUARANTINE_ORDER = ["quarantined_at", "quarantine_id"]


def validate_restore_requests(
    requests: DataFrame, archive: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``status`` to deduplicated restore requests, and the archived values to the successful ones.

    Only a product's latest row image is used, and only the first request for each product can succeed.
    """
    position = F.struct(*REQUEST_ORDER)
    first_requests = requests.groupBy("product_id").agg(
        F.min(position).alias("first_request")
    )
    images = archive.filter(F.col("table_name") == PRODUCTS.name).withColumnRenamed(
        "record_id", "product_id"
    )
    latest_images = get_latest_per_group(
        images.join(first_requests, "product_id", "left_semi"),
        ["product_id"],
        ["deletion_date", "archive_id"],
    )
    flagged = with_parent_exists(
        first_requests, "product_id", products.select("product_id"), "stored"
    )
    status = (
        F.when(
            F.col("stored") | (F.col("good") & (position > F.col("first_request"))),
            "EXISTS",
        )
        .when(F.col("archive_id").isNull(), "NOT_ARCHIVED")
        .when(F.col("good"), "OK")
        .otherwise("BAD_IMAGE")
    )
    return join_group_values(
        requests,
        flagged.join(
            _parse_archived_images(staged(latest_images)), "product_id", "left"
        ),
        ["product_id"],
    ).select(
        *requests.columns,
        status.alias("status"),
        *(F.when(status == "OK", F.col(name)).alias(name) for name in RESTORED_COLUMNS),
    )


def validate_quarantined_products(
    quarantined: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    last_id: int,
) -> DataFrame:
    """Add an ``outcome`` to quarantined products. Loaded rows without an id get sequential ids after ``last_id``."""
    flagged = with_parent_exists(
        quarantined, "category_id", categories.select("category_id"), "has_category"
    )
    flagged = with_parent_exists(
        flagged, "supplier_id", suppliers.select("supplier_id"), "has_supplier"
    )
    error_code = (
        F.when(
            F.coalesce(
                *column_violations(PRODUCTS, ["product_name", "unit_price"])
            ).isNotNull(),
            "BAD_VALUE",
        )
        .when(F.expr("category_id IS NOT NULL AND NOT has_category"), "NO_CATEGORY")
        .when(F.expr("supplier_id IS NOT NULL AND NOT has_supplier"), "NO_SUPPLIER")
    )
    validated = _with_outcome(
        flagged.select(*quarantined.columns, error_code.alias("fault")),
        products,
        PRODUCTS.key,
    )
    needs_id = (F.col("outcome") == LOADED) & F.col("product_id").isNull()
    new_id = F.when(needs_id, F.col("place") + last_id).otherwise(F.col("product_id"))
    return (
        with_row_numbers(validated, [~needs_id, *_QUARANTINE_ORDER], "place")
        .withColumn("product_id", new_id)
        .drop("place")
    )


def validate_quarantined_stock(
    quarantined: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Add an ``outcome`` to quarantined stock rows."""
    flagged = with_parent_exists(
        quarantined, "warehouse_id", warehouses.select("warehouse_id"), "has_warehouse"
    )
    flagged = with_parent_exists(
        flagged, "product_id", products.select("product_id"), "has_product"
    )
    error_code = (
        F.when(F.expr("warehouse_id IS NULL OR product_id IS NULL"), "BAD_VALUE")
        .when(~F.col("has_warehouse"), "NO_WAREHOUSE")
        .when(~F.col("has_product"), "NO_PRODUCT")
    )
    return _with_outcome(
        flagged.select(*quarantined.columns, error_code.alias("fault")),
        inventory,
        INVENTORY.key,
    )


def _with_outcome(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``outcome``: the row's ``fault`` if it has one, otherwise ``LOADED`` or ``DUPLICATE``.

    The first valid row for each key not in ``existing`` is loaded, as is every valid row without a product id.
    """
    df = staged(df)
    position = F.struct(*_QUARANTINE_ORDER)
    first_per_key = (
        df.filter("fault IS NULL").groupBy(*key).agg(F.min(position).alias("first"))
    )
    is_loadable = F.col("product_id").isNull() | position.eqNullSafe(F.col("first"))
    outcome = F.coalesce("fault", F.when(is_loadable, LOADED).otherwise("DUPLICATE"))
    new_keys = first_per_key.join(existing, list(key), "left_anti")
    return (
        join_group_values(df, new_keys, key, "left")
        .withColumn("outcome", outcome)
        .drop("fault", "first")
    )


def _parse_archived_images(archived: DataFrame) -> DataFrame:
    """Parse one row image per product and flag valid ones in ``good``, which is null for malformed JSON."""
    deliveries = archived.selectExpr(
        "product_id AS delivery_id",
        "deletion_date AS received_at",
        "table_name AS source_name",
        "'[' || record_data || ']' AS payload",
    )
    price = parse_decimal(text("unit_price"), MONEY_TYPE)
    stock = parse_decimal(text("units_in_stock"), QUANTITY_TYPE)
    is_valid = (
        _is_valid_name("product_name")
        & price.isNotNull()
        & (text("units_in_stock").isNull() | stock.isNotNull())
    )
    parsed = (
        parse_json_records(deliveries)
        .filter("seq = 1")
        .select(
            F.col("delivery_id").alias("product_id"),
            text("product_name").alias("product_name"),
            price.alias("unit_price"),
            F.when(has("units_in_stock"), stock).otherwise(0).alias("units_in_stock"),
            is_valid.alias("good"),
        )
    )
    return archived.select("product_id", "archive_id").join(
        parsed, "product_id", "left"
    )


def _is_valid_name(name: str) -> Column:
    return (kind(name) == "string") & F.length(text(name)).between(
        1, PRODUCTS.field(name).max_length
    )
