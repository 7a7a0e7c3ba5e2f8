"""Streaming services that incrementally update the business tables and summaries, reusing the batch job logic."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import catalogue
from stockwright.operators.changes import LINE
from stockwright.plans import loader
from stockwright.plans.catalogue import (
    REQUEST_OUTCOMES,
    UPDATE,
    advance_patches,
    record_outcomes,
)
from stockwright.plans.inventory import (
    STOCK_ALERTS,
    book_stock_movements,
    read_booked_inventory,
)
from stockwright.plans.refresh import (
    apply_changes,
    logging_failure,
    initialise_summaries,
)
from stockwright.plans.summaries import read_summaries
from stockwright.schema import DELIVERIES, ORDER_CHANGES, PRODUCT_REQUESTS, PRODUCTS
from stockwright.sources import landing, records
from stockwright.sources.store import Store
from stockwright.staging import materialize
from stockwright.streaming.service import Service

MAX_REFRESH_ATTEMPTS = 3


def stream_landing_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load each new file in the landing directory exactly once and return the loaded records."""
    store = Store(spark, data_dir, store_dir)
    landing_path = str(landing_dir or store.folder.path("landing"))
    service = Service(
        store,
        "landing",
        lambda entries, _: loader.load_folder(store, landing_path, entries),
    )
    if landing_dir:
        service.run(landing.stream_entries(spark, landing_path), interval)
    else:
        files = records.select_file_deliveries(store.read(DELIVERIES))
        for batch_dir in service.split(DELIVERIES, files):
            landing.write_deliveries(
                spark.read.schema(files.schema).parquet(store.folder.path(batch_dir)),
                landing_path,
            )
            service.run(landing.stream_entries(spark, landing_path))
    return store.read(loader.LOADED_RECORDS)


def stream_inventory(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the inventory from a stream of line changes, deducting each exactly once."""
    store = _run_order_book_stream(
        Store(spark, data_dir, store_dir), "inventory", feed_dir, interval
    )
    return read_booked_inventory(store)


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the inventory as in ``stream_inventory`` and return the low-stock alerts, raised in arrival order."""
    store = _run_order_book_stream(
        Store(spark, data_dir, store_dir), "alerts", feed_dir, interval
    )
    return store.read(STOCK_ALERTS).drop("warehouse_id", "changed_at")


def stream_summaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update orders, lines and the summaries at all four grains from a stream of changes.

    A failed refresh is logged and retried. After ``MAX_REFRESH_ATTEMPTS`` failures, the service stops at that batch.
    """
    store = Store(spark, data_dir, store_dir)

    def refresh_with_retries(changes: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(MAX_REFRESH_ATTEMPTS)):
            try:
                with logging_failure(store):
                    apply_changes(store, changes)
                return
            except Exception:
                if not attempts_left:
                    raise

    initialise_summaries(store)
    Service(store, "summaries", refresh_with_retries).follow(
        ORDER_CHANGES, feed_dir, interval
    )
    return read_summaries(store)


def stream_product_updates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply partial updates to the catalogue, handling late, duplicate and out-of-order requests.

    Conflicts are resolved by last-write-wins per column, so a late update still applies to columns no newer one has set.
    """
    store = Store(spark, data_dir, store_dir)

    def apply_updates(requests: DataFrame, batch_id: int) -> None:
        partitions = store.partitions_of(PRODUCTS, requests)
        products = store.read(PRODUCTS, partitions)
        updates = catalogue.filter_requests(
            store.unseen(REQUEST_OUTCOMES, requests), UPDATE
        )
        validated_updates = materialize(
            catalogue.validate_updates(
                updates, catalogue.get_product_lifetimes(products)
            )
        )
        with store.step():
            record_outcomes(store, validated_updates)
            patches = advance_patches(store, validated_updates)
            store.upsert(
                PRODUCTS,
                catalogue.apply_patches(products, patches, "inner"),
                partitions,
            )

    Service(store, "product_updates", apply_updates).follow(
        PRODUCT_REQUESTS, feed_dir, interval
    )
    return store.read(PRODUCTS).select(
        "product_id", *catalogue.PATCHED_COLUMNS, "updated_at"
    )


def _run_order_book_stream(
    store: Store, name: str, feed_dir: str | None, interval: str | None
) -> Store:
    service = Service(
        store,
        name,
        lambda changes, _: book_stock_movements(
            store, changes, alert_order="received_at"
        ),
    )
    service.follow(ORDER_CHANGES, feed_dir, interval, prepare=LINE.changes)
    return store
