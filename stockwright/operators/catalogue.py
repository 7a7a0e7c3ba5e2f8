"""Batch validation of product add, update and delete requests, equivalent to applying them sequentially.

A product exists from its add (or from the start) until its first successful delete. Given those two
bounds, every request can be validated with a join instead of a replay. Validated requests have a
``status``, which is ``OK`` or one of the keys of ``MESSAGES``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.money import coalesce_zero
from stockwright.functions.text import normalize_name, build_product_code
from stockwright.operators.changes import LINE
from stockwright.operators.constraints import column_violations, with_parent_exists
from stockwright.operators.groups import join_group_values, argmax, union_by_name
from stockwright.operators.ordering import (
    lead_value,
    last_non_null,
    with_row_numbers,
    running_count,
    with_window_measures,
)
from stockwright.schema import MONEY_TYPE, PRODUCTS
from stockwright.staging import materialize, staged

REQUEST_ORDER = ["requested_at", "request_id"]
PATCHED_COLUMNS = ("product_name", "unit_price", "units_in_stock")

MESSAGES = {
    "BAD_PRICE": "The unit price must be above zero.",
    "NO_CATEGORY": "The category does not exist.",
    "NO_SUPPLIER": "The supplier does not exist.",
    "BAD_VALUE": "The name or the price is missing or does not fit its column.",
    "NOT_FOUND": "The product does not exist.",
    "BLOCKED": "Order lines, stock rows or summaries still refer to the product.",
    "EXISTS": "The product is in the catalogue.",
    "NOT_ARCHIVED": "The archive has no image of the product.",
    "BAD_IMAGE": "The product's latest image cannot be read, or its values do not fit.",
}


def filter_requests(feed: DataFrame, *ops: str) -> DataFrame:
    """Return the deduplicated requests whose operation is one of ``ops``."""
    return feed.filter(F.col("op").isin(*ops)).distinct()


def validate_adds(
    requests: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    last_sequence_number: int,
) -> DataFrame:
    """Validate add requests and assign a ``product_id`` and ``product_code`` to the accepted ones.

    Each accepted add consumes two sequence numbers after ``last_sequence_number``: one for its code, the next for its id.
    """
    is_invalid = F.coalesce(
        *column_violations(PRODUCTS, ["product_name", "unit_price"])
    ).isNotNull()
    status = F.coalesce(
        F.when(F.col("unit_price") <= 0, "BAD_PRICE"),
        _missing_parent_status(),
        F.when(is_invalid, "BAD_VALUE"),
        F.lit("OK"),
    )
    validated = _with_parent_names(requests, categories, suppliers).withColumn(
        "status", status
    )
    is_accepted = F.col("status") == "OK"
    product_id = F.when(is_accepted, F.col("place") * 2 + last_sequence_number)
    return (
        with_row_numbers(validated, [~is_accepted, *REQUEST_ORDER], "place")
        .withColumns(
            {
                "product_id": product_id,
                "product_code": build_product_code(
                    F.col("category_name"), F.col("company_name"), product_id - 1
                ),
                "unit_price": F.col("unit_price").try_cast(MONEY_TYPE),
                "units_in_stock": coalesce_zero("units_in_stock"),
                "reorder_level": coalesce_zero("reorder_level"),
            }
        )
        .select(*requests.columns, "status", "product_code")
    )


def get_added_products(validated_adds: DataFrame) -> DataFrame:
    """Return a product row for each accepted add, with the request's sort key in ``added``."""
    return validated_adds.filter(F.col("status") == "OK").select(
        *(column for column in PRODUCTS.columns if column in validated_adds.columns),
        F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
        _request_sort_key().alias("added"),
    )


def get_product_lifetimes(
    products: DataFrame, added_products: DataFrame | None = None
) -> DataFrame:
    """Return each product's lifetime as ``added`` and ``deleted`` request sort keys, null where there is no request."""
    null_sort_key = F.lit(None).cast(
        "struct<requested_at: timestamp_ntz, request_id: bigint>"
    )
    lifetimes = products.select("product_id", null_sort_key.alias("added"))
    if added_products is not None:
        lifetimes = lifetimes.unionByName(added_products.select("product_id", "added"))
    return lifetimes.withColumn("deleted", null_sort_key)


def validate_deletes(
    requests: DataFrame, lifetimes: DataFrame, referenced_ids: DataFrame
) -> DataFrame:
    """Validate delete requests. An existing product's first delete succeeds unless its id is in ``referenced_ids``."""
    first_deletes = (
        requests.join(lifetimes, "product_id")
        .filter(_product_exists())
        .groupBy("product_id")
        .agg(F.min(_request_sort_key()).alias("first_try"))
    )
    first_deletes = with_parent_exists(
        first_deletes, "product_id", referenced_ids.distinct(), "blocked"
    )
    status = (
        F.when(
            F.col("blocked") & (_request_sort_key() >= F.col("first_try")), "BLOCKED"
        )
        .when(_request_sort_key() == F.col("first_try"), "OK")
        .otherwise("NOT_FOUND")
    )
    return join_group_values(requests, first_deletes, ["product_id"], "left").select(
        *requests.columns, status.alias("status")
    )


def get_deleted_products(validated_deletes: DataFrame) -> DataFrame:
    """Return the id of each deleted product, with the request's sort key in ``deleted``."""
    return validated_deletes.filter(F.col("status") == "OK").select(
        "product_id", _request_sort_key().alias("deleted")
    )


def validate_updates(requests: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Validate update requests. Any price that fits the column is allowed; a null or an empty name means no change."""
    name_too_long = F.length("product_name") > PRODUCTS.field("product_name").max_length
    price = F.col("unit_price").try_cast(MONEY_TYPE)
    status = (
        F.when(F.col("known").isNull() | ~_product_exists(), "NOT_FOUND")
        .when(
            name_too_long | (F.col("unit_price").isNotNull() & price.isNull()),
            "BAD_VALUE",
        )
        .otherwise("OK")
    )
    return (
        join_group_values(
            requests, lifetimes.withColumn("known", F.lit(True)), ["product_id"], "left"
        )
        .withColumns(
            {
                "status": status,
                "product_name": F.nullif("product_name", F.lit("")),
                "unit_price": price,
            }
        )
        .select(*requests.columns, "status")
    )


def build_patches(validated_updates: DataFrame) -> DataFrame:
    """Convert accepted updates to patches that pair each non-null value with its request's sort key."""
    return validated_updates.filter(F.col("status") == "OK").select(
        "product_id",
        *(
            F.when(
                F.col(name).isNotNull(),
                F.struct(*REQUEST_ORDER, F.col(name).alias("value")),
            ).alias(f"new_{name}")
            for name in PATCHED_COLUMNS
        ),
        F.col("requested_at").alias("patched_at"),
    )


def merge_patches(patches: DataFrame) -> DataFrame:
    """Merge each product's patches, keeping the latest value per column. The merge is commutative and associative."""
    return patches.groupBy("product_id").agg(
        *(F.max(f"new_{name}").alias(f"new_{name}") for name in PATCHED_COLUMNS),
        F.max("patched_at").alias("patched_at"),
    )


def apply_patches(
    products: DataFrame, merged_patches: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply merged patches to products. With ``how="inner"``, return only the patched products."""
    patched_values = {
        name: F.coalesce(f"new_{name}.value", name) for name in PATCHED_COLUMNS
    }
    return (
        products.join(merged_patches, "product_id", how)
        .withColumns(
            {**patched_values, "updated_at": F.coalesce("patched_at", "updated_at")}
        )
        .select(*products.columns)
    )


def with_message(validated_requests: DataFrame) -> DataFrame:
    """Add a user-facing ``message`` column that describes each request's outcome."""
    product_code = (
        F.col("product_code")
        if "product_code" in validated_requests.columns
        else F.lit(None)
    )
    success_message = (
        F.when(
            F.col("op") == "ADD",
            F.format_string(
                "Product added with id %d and code %s.", "product_id", product_code
            ),
        )
        .when(F.col("op") == "UPDATE", "Product updated.")
        .when(F.col("op") == "RESTORE", "Product restored.")
        .otherwise("Product deleted.")
    )
    message = F.when(F.col("status") == "OK", success_message)
    for status, text in MESSAGES.items():
        message = message.when(F.col("status") == status, text)
    return validated_requests.withColumn("message", message)


def assign_ids(requests: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive product ids after ``last_id`` to requests without one, and flag them as ``generated``."""
    has_id = F.col("product_id").isNotNull()
    return with_row_numbers(
        requests.select(*REQUEST_ORDER, "product_id"), [has_id, *REQUEST_ORDER], "place"
    ).select(
        "request_id",
        F.coalesce("product_id", F.col("place") + last_id).alias("product_id"),
        (~has_id).alias("generated"),
    )


def product_codes(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Generate codes, in id order, for products whose category and supplier exist, and count each code's occurrences."""
    validated = _with_parent_names(products, categories, suppliers).select(
        "product_id",
        "category_name",
        "company_name",
        F.coalesce(_missing_parent_status(), F.lit("OK")).alias("status"),
    )
    is_accepted = F.col("status") == "OK"
    sequence_number = F.when(is_accepted, F.col("place"))
    product_codes = with_row_numbers(
        validated, [~is_accepted, "product_id"], "place"
    ).select(
        "product_id",
        "status",
        sequence_number.alias("sequence_number"),
        build_product_code(
            F.col("category_name"), F.col("company_name"), sequence_number
        ).alias("product_code"),
    )
    code_counts = (
        product_codes.filter(is_accepted)
        .groupBy("product_code")
        .agg(F.count("*").alias("code_uses"))
    )
    return join_group_values(product_codes, code_counts, ["product_code"], "left")


def with_usage_counts(products: DataFrame, **child_tables: DataFrame) -> DataFrame:
    """Add a column per child table with the number of rows that reference each product."""
    for name, child_df in child_tables.items():
        counts = child_df.groupBy("product_id").agg(F.count("*").alias(name))
        products = products.join(counts, "product_id", "left").withColumn(
            name, coalesce_zero(name)
        )
    return products


def find_duplicate_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Find products with the same supplier and normalised name. The one with the most order lines is the survivor."""
    group_keys = ["match_name", "supplier_id"]
    normalized = products.select(
        "product_id", "supplier_id", normalize_name("product_name").alias("match_name")
    )
    line_counts = materialize(with_usage_counts(normalized, line_count=lines))
    duplicate_groups = (
        line_counts.groupBy(*group_keys)
        .agg(
            argmax("product_id", "line_count").alias("survivor_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return join_group_values(line_counts, duplicate_groups, group_keys).select(
        "product_id", "survivor_id", "group_size", "line_count"
    )


def validate_merges(duplicates: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each duplicate a merge ``status``. A product that shares an order with another in its group cannot be merged."""
    candidate_lines = lines.select("order_id", "product_id").join(
        duplicates.select("product_id", "survivor_id"), "product_id"
    )
    shared_orders = (
        candidate_lines.groupBy("order_id", "survivor_id").count().filter("count > 1")
    )
    conflicting_ids = (
        join_group_values(
            candidate_lines, shared_orders, ["order_id", "survivor_id"], "left_semi"
        )
        .select("product_id")
        .distinct()
    )
    status = F.when(F.expr("product_id = survivor_id"), "SURVIVOR").when(
        F.col("conflict"), "CONFLICT"
    )
    return with_parent_exists(
        duplicates, "product_id", conflicting_ids, "conflict"
    ).select("product_id", "survivor_id", status.otherwise("MERGED").alias("status"))


def remap_to_survivors(df: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Replace ``product_id`` with ``survivor_id`` in every row that references a merged product."""
    joined = df.join(survivor_mapping, "product_id", "left")
    return joined.withColumn(
        "product_id", F.coalesce("survivor_id", "product_id")
    ).select(*df.columns)


def build_product_history(
    products: DataFrame, validated_updates: DataFrame
) -> DataFrame:
    """Build a type 2 SCD history: the stored version of each product, then one per update that changes name or price."""
    tracked_columns = ["product_name", "unit_price"]
    updates = validated_updates.filter(F.col("status") == "OK").select(
        "product_id", *REQUEST_ORDER, *tracked_columns
    )
    # The stored row has null request columns, so it sorts before every update.
    events = staged(
        union_by_name(
            [
                updates.dropna(how="all", subset=tracked_columns),
                products.select("product_id", *tracked_columns),
            ]
        )
    )
    previous_values = {
        f"old_{name}": last_non_null(F.col(name), include_own=False)
        for name in tracked_columns
    }
    versions = staged(
        with_window_measures(events, ["product_id"], REQUEST_ORDER, **previous_values)
        .filter(
            "request_id IS NULL OR product_name <> old_product_name OR unit_price <> old_unit_price"
        )
        .select(
            "product_id",
            *REQUEST_ORDER,
            *(F.coalesce(name, f"old_{name}").alias(name) for name in tracked_columns),
        )
    )
    numbered = with_window_measures(
        versions,
        ["product_id"],
        REQUEST_ORDER,
        place=running_count(),
        valid_to=lead_value(F.col("requested_at")),
    )
    return numbered.selectExpr(
        "product_id",
        "place - 1 AS version",
        *tracked_columns,
        "requested_at AS valid_from",
        "valid_to",
        "request_id",
    )


def compare_to_list_prices(
    feed: DataFrame, validated_updates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare the price on each incoming order line with the list price in effect when it was written.

    This is an as-of join: lines and price changes are sorted together per product, and each line takes the last
    preceding price. A price change with the same timestamp as a line sorts first, because its ``change_id`` is null.
    """
    charged_prices = (
        LINE.changes(feed, "INSERT", "UPDATE")
        .selectExpr(
            "product_id", "changed_at AS at", "change_id", "unit_price AS charged_price"
        )
        .dropna()
        .distinct()
    )
    price_changes = validated_updates.filter(
        "status = 'OK' AND unit_price IS NOT NULL"
    ).selectExpr("product_id", "requested_at AS at", "request_id", "unit_price")
    list_price = F.when(
        F.col("unit_price").isNotNull(), F.struct("unit_price", "request_id")
    )
    events = staged(
        union_by_name(
            [charged_prices, price_changes, products.select("product_id", "unit_price")]
        )
    )
    return (
        with_window_measures(
            events,
            ["product_id"],
            ["at", "change_id", "request_id"],
            in_force=last_non_null(list_price),
        )
        .filter("change_id IS NOT NULL AND in_force IS NOT NULL")
        .selectExpr(
            "change_id",
            "product_id",
            "charged_price",
            "in_force.unit_price AS list_price",
            "in_force.request_id",
            "charged_price - in_force.unit_price AS difference",
        )
    )


def _request_sort_key() -> Column:
    return F.struct(*REQUEST_ORDER)


def _product_exists() -> Column:
    """Check whether a request falls within the product lifetime it was joined with."""
    added, deleted = F.col("added"), F.col("deleted")
    return (added.isNull() | (added < _request_sort_key())) & (
        deleted.isNull() | (_request_sort_key() < deleted)
    )


def _with_parent_names(
    df: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    with_category = df.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    )
    return with_category.join(
        suppliers.select("supplier_id", "company_name"), "supplier_id", "left"
    )


def _missing_parent_status() -> Column:
    return F.when(F.col("category_name").isNull(), "NO_CATEGORY").when(
        F.col("company_name").isNull(), "NO_SUPPLIER"
    )
