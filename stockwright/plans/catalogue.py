"""Jobs that update the product catalogue, maintain its audit trail and report on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import coalesce_zero
from stockwright.functions.periods import timestamp_ntz_literal
from stockwright.functions.text import normalize_name
from stockwright.operators import audit, catalogue, stock
from stockwright.operators.catalogue import filter_requests
from stockwright.operators.groups import union_by_name
from stockwright.operators.similarity import find_similar_pairs
from stockwright.plans.common import (
    archive,
    save_id_high_water_mark,
    get_id_high_water_mark,
    log_events,
)
from stockwright.plans.inventory import read_unbooked_movements
from stockwright.schema import (
    PARTITION_BY_PRODUCT,
    COUNT_TYPE,
    DELETED_RECORDS_ARCHIVE,
    ID_TYPE,
    INVENTORY,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    OPERATION_LOGS,
    ORDER_CHANGES,
    ORDER_DETAILS,
    PRODUCT_CATEGORIES,
    PRODUCT_REQUESTS,
    PRODUCTS,
    QUANTITY_TOTAL_TYPE,
    SALES_SUMMARIES,
    SUPPLIERS,
    TEXT_TYPE,
    WAREHOUSES,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import materialize, staged

ADD, UPDATE, DELETE = "ADD", "UPDATE", "DELETE"

# The outcome of each processed request. Requests recorded here are never reprocessed.
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    make_fields(
        request_id=ID_TYPE,
        op=TEXT_TYPE,
        status=TEXT_TYPE,
        product_id=ID_TYPE,
        product_code=TEXT_TYPE,
        message=TEXT_TYPE,
    ),
    key=("request_id",),
)

# The latest updated value for each product and column, with the request that set it.
PRODUCT_PATCHES = Table(
    "product_patches",
    make_fields(
        product_id=ID_TYPE,
        patched_at=TIMESTAMP_TYPE,
        **{
            f"new_{name}": f"struct<requested_at: {TIMESTAMP_TYPE}, request_id: {ID_TYPE}, value: {PRODUCTS.field(name).type}>"
            for name in catalogue.PATCHED_COLUMNS
        },
    ),
    key=("product_id",),
    partition=PARTITION_BY_PRODUCT,
)

ASSIGNED_IDS = Table(
    "assigned_product_ids",
    make_fields(request_id=ID_TYPE, product_id=ID_TYPE, generated="boolean"),
    key=("request_id",),
)

PRODUCT_HISTORY = Table(
    "product_history",
    make_fields(
        product_id=ID_TYPE,
        version=COUNT_TYPE,
        product_name=TEXT_TYPE,
        unit_price=MONEY_TYPE,
        valid_from=TIMESTAMP_TYPE,
        valid_to=TIMESTAMP_TYPE,
        request_id=ID_TYPE,
    ),
    key=("product_id", "version"),
)


def add_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process pending add requests: validate, generate a product code and ID, insert and log."""
    validated = process_requests(Store(spark, data_dir, store_dir), ADD)
    product_columns = (
        "product_id",
        "product_code",
        "product_name",
        "unit_price",
        "units_in_stock",
        "reorder_level",
    )
    is_accepted = F.col("status") == "OK"
    return validated.select(
        "request_id",
        "status",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in product_columns),
    )


def update_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending updates to product names, prices and stock, and return the updated catalogue."""
    store = Store(spark, data_dir, store_dir)
    process_requests(store, UPDATE)
    return _with_request_counts(store).select(
        "product_id", *catalogue.PATCHED_COLUMNS, "updates", "updated_at"
    )


def delete_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process pending delete requests: archive, delete and log each product unless it is still referenced."""
    return process_requests(Store(spark, data_dir, store_dir), DELETE).select(
        "request_id", "product_id", "status"
    )


def catalogue_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay pending adds, updates and deletes in chronological order, and return the updated catalogue."""
    store = Store(spark, data_dir, store_dir)
    process_requests(store, ADD, UPDATE, DELETE)
    return _with_request_counts(store).drop(
        "units_on_order", "discontinued", "created_at", "updated_at"
    )


def archive_deleted(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process pending delete requests, and return the archive with product columns parsed from ``record_data``."""
    store = Store(spark, data_dir, store_dir)
    process_requests(store, DELETE)
    return (
        store.read(DELETED_RECORDS_ARCHIVE)
        .select("record_id", "table_name", "record_data", "deletion_date", "deleted_by")
        .withColumns(
            {
                name: audit.parse_archived_product()[name]
                for name in audit.ARCHIVED_COLUMNS[1:]
            }
        )
    )


def audit_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append events for pending requests and unbooked order lines to the operation log, and return the log.

    Adds, updates, deletes and stock movements are each validated against the current tables, which are not
    modified. No event is logged twice, whether this job runs before or after the job that applies it. Restores,
    merges and failed refreshes have no source row in either feed and are excluded from the result.
    """
    store = Store(spark, data_dir, store_dir)
    products = store.read(PRODUCTS)
    requests = store.unseen(REQUEST_OUTCOMES, store.read(PRODUCT_REQUESTS))
    lifetimes = catalogue.get_product_lifetimes(products)
    validated_dfs = [
        _validate_adds(store, requests, get_id_high_water_mark(store, PRODUCTS)),
        catalogue.validate_updates(filter_requests(requests, UPDATE), lifetimes),
        catalogue.validate_deletes(
            filter_requests(requests, DELETE),
            lifetimes,
            _read_referenced_product_ids(store),
        ),
    ]
    entries = list(map(audit.request_entries, validated_dfs))

    movements = materialize(read_unbooked_movements(store))
    warehouse_id = stock.get_default_warehouse_id(store.read(WAREHOUSES))
    if warehouse_id is None:
        entries.append(audit.build_unbooked_entries(movements))
    else:
        alerts = stock.compute_running_stock(
            movements, store.read(INVENTORY), products, warehouse_id
        ).filter("alert")
        entries += [
            audit.build_movement_entries(movements),
            audit.build_alert_entries(alerts),
        ]
    log_events(store, union_by_name(entries))
    feed_entries = store.read(OPERATION_LOGS).filter(
        F.col("source_table").isin(PRODUCT_REQUESTS.name, ORDER_CHANGES.name)
    )
    event_columns = ("table_name", "operation_type", "source_id")
    return feed_entries.select(
        *event_columns,
        "log_id",
        "record_id",
        "operation_date",
        "user_name",
        "additional_info",
    )


def assign_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign consecutive new IDs to add requests that have no product ID, without validating the requests."""
    store = Store(spark, data_dir, store_dir)
    requests = filter_requests(
        store.unseen(ASSIGNED_IDS, store.read(PRODUCT_REQUESTS)), ADD
    )
    max_supplied_id, missing_id_count = requests.agg(
        F.max("product_id"), F.count_if(F.col("product_id").isNull())
    ).first()
    high_water_mark = get_id_high_water_mark(store, PRODUCTS, at_least=max_supplied_id)
    with store.step():
        store.append(ASSIGNED_IDS, catalogue.assign_ids(requests, high_water_mark))
        save_id_high_water_mark(store, PRODUCTS, high_water_mark + missing_id_count)
    return store.read(ASSIGNED_IDS)


def product_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate each product's code from its category, supplier and a sequence number, and report collisions."""
    store = Store(spark, data_dir, store_dir)
    return catalogue.product_codes(
        store.read(PRODUCTS), store.read(PRODUCT_CATEGORIES), store.read(SUPPLIERS)
    )


def blocked_deletes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag products that cannot be deleted, and count the order lines and inventory rows referencing each."""
    store = Store(spark, data_dir, store_dir)
    products = store.read(PRODUCTS).select("product_id")
    usage_counts = catalogue.with_usage_counts(
        products, line_count=store.read(ORDER_DETAILS), stock_rows=store.read(INVENTORY)
    )
    return usage_counts.withColumn(
        "blocked", F.expr("line_count > 0 OR stock_rows > 0")
    )


def duplicate_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find products duplicated by repeated loads, and identify the surviving record to merge each into."""
    store = Store(spark, data_dir, store_dir)
    return catalogue.find_duplicate_products(
        store.read(PRODUCTS), store.read(ORDER_DETAILS)
    )


def merge_duplicate_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remap each duplicate's order lines and inventory to its survivor, then archive, delete and log the duplicate.

    A duplicate that shares an order with another product in its group is marked ``CONFLICT`` and kept, because a
    product can appear only once per order. Returns the original groups with post-merge usage counts and stock.
    """
    store = Store(spark, data_dir, store_dir)
    products = store.read(PRODUCTS)
    lines = store.read(ORDER_DETAILS)
    validated = staged(
        catalogue.validate_merges(
            staged(catalogue.find_duplicate_products(products, lines)), lines
        )
    )
    survivor_mapping = validated.filter(F.col("status") == "MERGED").select(
        "product_id", "survivor_id"
    )
    request_columns = {
        "op": F.lit(DELETE),
        "status": F.lit("OK"),
        "requested_at": timestamp_ntz_literal(store.run_time),
    }
    deletions = survivor_mapping.withColumns(
        {**request_columns, "user_name": F.current_user()}
    )
    with store.step():
        store.replace(
            ORDER_DETAILS, catalogue.remap_to_survivors(lines, survivor_mapping)
        )
        store.replace(
            INVENTORY,
            stock.aggregate_inventory(
                catalogue.remap_to_survivors(store.read(INVENTORY), survivor_mapping)
            ),
        )
        store.replace(
            PRODUCTS, products.join(survivor_mapping, "product_id", "left_anti")
        )
        archive(store, audit.build_archive_rows(deletions, products))
        log_events(store, audit.request_entries(deletions, source=PRODUCTS))
    inventory = store.read(INVENTORY)
    inventory_totals = inventory.groupBy("product_id").agg(
        F.sum("quantity").alias("stock_quantity")
    )
    return (
        catalogue.with_usage_counts(
            validated, line_count=store.read(ORDER_DETAILS), stock_rows=inventory
        )
        .join(inventory_totals, "product_id", "left")
        .withColumn(
            "stock_quantity", coalesce_zero("stock_quantity").cast(QUANTITY_TOTAL_TYPE)
        )
    )


def similar_product_names(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Find near-duplicate product names, since typos split a product's sales in reports."""
    products = Store(spark, data_dir, store_dir).read(PRODUCTS)
    return find_similar_pairs(
        products.select(normalize_name("product_name").alias("name")), threshold
    )


def product_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the name and price history of each exported product as SCD Type 2 versions."""
    store = Store(spark, data_dir, store_dir)
    store.replace(
        PRODUCT_HISTORY,
        catalogue.build_product_history(
            store.read_export(PRODUCTS), _get_updates_since_export(store)
        ),
    )
    return store.read(PRODUCT_HISTORY)


def line_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each incoming order line with the list price in effect at the time."""
    store = Store(spark, data_dir)
    return catalogue.compare_to_list_prices(
        store.read(ORDER_CHANGES),
        _get_updates_since_export(store),
        store.read(PRODUCTS),
    )


def process_requests(store: Store, *ops: str) -> DataFrame:
    """Apply pending requests for ``ops`` in order within one store step, and return them with their status."""
    requests = store.unseen(REQUEST_OUTCOMES, store.read(PRODUCT_REQUESTS))
    products = store.read(PRODUCTS)
    lifetimes = catalogue.get_product_lifetimes(products)
    high_water_mark = get_id_high_water_mark(store, PRODUCTS)
    validated_by_op = {}
    if ADD in ops:
        validated_by_op[ADD] = _validate_adds(store, requests, high_water_mark)
        added_products = catalogue.get_added_products(validated_by_op[ADD])
        high_water_mark = (
            added_products.agg(F.max("product_id")).first()[0] or high_water_mark
        )
        lifetimes = catalogue.get_product_lifetimes(products, added_products)
        products = products.unionByName(
            PRODUCTS.conform(added_products, store.run_time)
        )
    if DELETE in ops:
        validated_by_op[DELETE] = materialize(
            catalogue.validate_deletes(
                filter_requests(requests, DELETE),
                lifetimes,
                _read_referenced_product_ids(store),
            )
        )
        lifetimes = lifetimes.drop("deleted").join(
            catalogue.get_deleted_products(validated_by_op[DELETE]),
            "product_id",
            "left",
        )
    if UPDATE in ops:
        validated_by_op[UPDATE] = materialize(
            catalogue.validate_updates(filter_requests(requests, UPDATE), lifetimes)
        )

    validated_requests = union_by_name(validated_by_op.values())
    with store.step():
        record_outcomes(store, validated_requests)
        save_id_high_water_mark(store, PRODUCTS, high_water_mark)
        if UPDATE in ops:
            products = catalogue.apply_patches(
                products, advance_patches(store, validated_by_op[UPDATE])
            )
        if DELETE in ops:
            archive(store, audit.build_archive_rows(validated_by_op[DELETE], products))
            products = products.join(
                catalogue.get_deleted_products(validated_by_op[DELETE]),
                "product_id",
                "left_anti",
            )
        if ops == (ADD,):
            store.append(PRODUCTS, added_products)
        else:
            store.replace(PRODUCTS, products)
    return validated_requests


def record_outcomes(store: Store, validated_requests: DataFrame) -> None:
    """Record the outcome of every request, and log the successful ones."""
    with store.step():
        store.append(REQUEST_OUTCOMES, catalogue.with_message(validated_requests))
        log_events(store, audit.request_entries(validated_requests))


def advance_patches(store: Store, validated_updates: DataFrame) -> DataFrame:
    """Merge successful updates into the stored patches, and return the patches for the updated products."""
    new_patches = catalogue.build_patches(validated_updates)
    partitions = store.partitions_of(PRODUCT_PATCHES, new_patches)
    existing_patches = store.read(PRODUCT_PATCHES, partitions).join(
        new_patches.select("product_id").distinct(), "product_id", "semi"
    )
    patches = materialize(
        catalogue.merge_patches(new_patches.unionByName(existing_patches))
    )
    store.upsert(PRODUCT_PATCHES, patches, partitions)
    return patches


def _validate_adds(
    store: Store, requests: DataFrame, high_water_mark: int
) -> DataFrame:
    categories = store.read(PRODUCT_CATEGORIES)
    suppliers = store.read(SUPPLIERS)
    return catalogue.validate_adds(
        filter_requests(requests, ADD), categories, suppliers, high_water_mark
    )


def _read_referenced_product_ids(store: Store) -> DataFrame:
    return union_by_name(
        store.read(table).select("product_id")
        for table in (ORDER_DETAILS, INVENTORY, SALES_SUMMARIES)
    )


def _get_updates_since_export(store: Store) -> DataFrame:
    updates = filter_requests(store.read(PRODUCT_REQUESTS), UPDATE)
    return catalogue.validate_updates(
        updates, catalogue.get_product_lifetimes(store.read_export(PRODUCTS))
    )


def _with_request_counts(store: Store) -> DataFrame:
    """Return the catalogue with an ``added`` flag for products created by a request, and an ``updates`` count."""
    request_counts = (
        store.read(REQUEST_OUTCOMES)
        .filter(F.col("status") == "OK")
        .groupBy("product_id")
        .agg(
            F.bool_or(F.col("op") == ADD).alias("added"),
            F.count_if(F.col("op") == UPDATE).alias("updates"),
        )
    )
    return (
        store.read(PRODUCTS)
        .join(request_counts, "product_id", "left")
        .fillna({"added": False, "updates": 0})
    )
