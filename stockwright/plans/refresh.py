"""Steps that merge a batch of order changes and incrementally refresh the sales summaries.

Cost scales with the batch: orders and lines are read and rewritten only in partitions that contain changed orders.
The delta between those orders' old and new sales is applied to the daily and monthly per-product aggregates.
Affected days are then summarised from the daily aggregates, and months, quarters and years from the monthly ones.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.periods import (
    DAILY,
    GRAINS,
    MONTHLY,
    truncate_to_day,
    period_start,
)
from stockwright.operators import audit, changes, sales, summaries
from stockwright.operators.changes import LINE, ORDER, Entity
from stockwright.operators.groups import split_by_membership, union_by_name
from stockwright.plans.common import log_events, read_dated_lines
from stockwright.plans.summaries import (
    build_summaries,
    ensure_summaries,
    mark_summaries_complete,
    replace_summaries,
)
from stockwright.schema import (
    COUNT_TYPE,
    DATE_TYPE,
    EXACT_TOTAL_TYPE,
    ID_TYPE,
    ORDER_DETAILS,
    ORDER_HEADERS,
    QUANTITY_TOTAL_TYPE,
    SALES_SUMMARIES,
    Table,
    make_fields,
)
from stockwright.session import default_settings
from stockwright.sources.store import Store
from stockwright.staging import run_in_background, run_concurrently, staged

_PRODUCT_SALES_FIELDS = make_fields(
    sales_day=DATE_TYPE,
    product_id=ID_TYPE,
    line_count=COUNT_TYPE,
    quantity=QUANTITY_TOTAL_TYPE,
    revenue=EXACT_TOTAL_TYPE,
)
_PRODUCT_SALES_KEY = ("sales_day", "product_id")

# Keep input splits small: each task sorts the unchanged rows it copies by partition, using over 10x their on-disk size.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}

DAILY_PRODUCT_SALES = Table(
    "daily_product_sales",
    _PRODUCT_SALES_FIELDS,
    _PRODUCT_SALES_KEY,
    "trunc(sales_day, 'month')",
    arrives_in_order=True,
)
MONTHLY_PRODUCT_SALES = Table(
    "monthly_product_sales",
    _PRODUCT_SALES_FIELDS,
    _PRODUCT_SALES_KEY,
    "year(sales_day)",
    arrives_in_order=True,
)

_PRODUCT_SALES_SOURCE_VERSION_KEY = "product_sales/summed_for"


def initialise_summaries(store: Store) -> None:
    """Build the product sales aggregates and summaries from all stored orders, unless they are already up to date."""
    source_version = store.state_of(ORDER_HEADERS, ORDER_DETAILS)
    with store.step():
        if store.mark(_PRODUCT_SALES_SOURCE_VERSION_KEY) != source_version:
            store.replace(
                DAILY_PRODUCT_SALES,
                sales.product_sales(read_dated_lines(store), in_order=True),
            )
            daily_sales = store.read(DAILY_PRODUCT_SALES)
            store.replace(
                MONTHLY_PRODUCT_SALES,
                sales.roll_up_sales(daily_sales, MONTHLY, in_order=True),
            )
            store.set_mark(_PRODUCT_SALES_SOURCE_VERSION_KEY, source_version)
        ensure_summaries(store, DAILY_PRODUCT_SALES)


def apply_changes(
    store: Store, feed: DataFrame, skip_outdated: bool = True
) -> DataFrame:
    """Merge a batch of changes and refresh the affected periods in a single step. Returns those periods."""
    order_ids = feed.select("order_id").distinct()
    partitions = store.partitions_of(ORDER_HEADERS, feed)

    def read_affected_days_and_lines() -> tuple[DataFrame, DataFrame]:
        orders, lines = (
            changes.prune_to_feed_buckets(store.read(table, partitions), feed)
            for table in (ORDER_HEADERS, ORDER_DETAILS)
        )
        orders = orders.join(order_ids, "order_id", "left_semi")
        dated_lines = sales.join_order_dates(orders, lines)
        return (
            orders.select(truncate_to_day("order_date").alias("sales_day")).dropna(),
            dated_lines,
        )

    with store.step():
        initialise_summaries(store)
        old_days, old_lines = read_affected_days_and_lines()
        merge_changes(store, feed, (ORDER, LINE), partitions, skip_outdated)
        new_days, new_lines = read_affected_days_and_lines()
        days_future = run_in_background(
            store.spark, lambda: staged(old_days.union(new_days).distinct())
        )
        periods = _apply_sales_delta(
            store,
            staged(sales.compute_sales_delta(old_lines, new_lines)),
            days_future.result(),
        )
        store.set_mark(
            _PRODUCT_SALES_SOURCE_VERSION_KEY,
            store.state_of(ORDER_HEADERS, ORDER_DETAILS),
        )
        mark_summaries_complete(store)
    return periods


def merge_changes(
    store: Store,
    feed: DataFrame,
    entities: Sequence[Entity],
    partitions: Sequence[int],
    skip_outdated: bool = True,
) -> None:
    """Merge the feed into the affected partitions. A change is outdated if a newer one was applied to its key."""

    def stage_latest_changes(entity: Entity) -> DataFrame:
        versions = store.read(entity.versions, partitions) if skip_outdated else None
        return staged(changes.get_latest_changes(feed, entity, versions))

    with default_settings(store.spark, _SMALL_PARTITION_CONF), store.step():
        for entity, latest_changes in run_concurrently(
            store.spark, stage_latest_changes, entities
        ).items():
            merge = partial(changes.merged, deciding=latest_changes, entity=entity)
            store.rewrite(
                entity.table,
                partitions,
                merge,
                partial(changes.near_and_far, feed=latest_changes),
            )
            store.upsert(entity.versions, latest_changes, partitions)
        # Wait here; inside an enclosing step, the writes would otherwise continue after the config override is reverted.
        store.wait_for(*(entity.table for entity in entities))


@contextmanager
def logging_failure(store: Store) -> Iterator[None]:
    """Write an ERROR row to the operation log and re-raise if the summary refresh fails."""
    try:
        yield
    except Exception as error:
        log_events(
            store, audit.build_failure_entry(store.spark, SALES_SUMMARIES, error)
        )
        raise


def _apply_sales_delta(store: Store, delta: DataFrame, days: DataFrame) -> DataFrame:
    def merge_delta(grain: str, existing: DataFrame) -> DataFrame:
        return sales.roll_up_sales(existing.unionByName(delta), grain, in_order=True)

    def split_affected_rows(
        grain: str, existing: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return split_by_membership(existing, delta, period_start(grain, "sales_day"))

    months = store.partitions_of(DAILY_PRODUCT_SALES, days)
    years = sorted({month.year for month in months})
    store.rewrite(
        DAILY_PRODUCT_SALES,
        months,
        partial(merge_delta, DAILY),
        partial(split_affected_rows, DAILY),
    )
    store.rewrite(
        MONTHLY_PRODUCT_SALES,
        years,
        partial(merge_delta, MONTHLY),
        partial(split_affected_rows, MONTHLY),
    )
    periods = summaries.get_distinct_periods(days)
    affected_daily_sales = store.read(DAILY_PRODUCT_SALES, months).join(
        F.broadcast(days), "sales_day", "left_semi"
    )
    refreshed_summaries = [
        build_summaries(store, affected_daily_sales, GRAINS[:1], periods),
        build_summaries(
            store, store.read(MONTHLY_PRODUCT_SALES, years), GRAINS[1:], periods
        ),
    ]
    replace_summaries(
        store, union_by_name(refreshed_summaries), F.col("listed"), periods
    )
    return periods
