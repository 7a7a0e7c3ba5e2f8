"""Jobs that apply the order change feed and keep the summaries in sync with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import coalesce_zero
from stockwright.functions.periods import (
    LATEST,
    MONTHLY,
    YEARLY,
    DateTimeLike,
    timestamp_ntz_literal,
    next_period_start,
    period_start,
    in_time_range,
)
from stockwright.operators import changes, entry, summaries
from stockwright.operators.changes import LINE, ORDER, Entity
from stockwright.operators.groups import union_by_name
from stockwright.plans.common import quarantine_rejected_rows
from stockwright.plans.inventory import book_stock_movements
from stockwright.plans.refresh import (
    apply_changes,
    logging_failure,
    merge_changes,
    initialise_summaries,
)
from stockwright.plans.summaries import read_summaries
from stockwright.schema import (
    COUNT_TYPE,
    DATE_TYPE,
    ID_TYPE,
    INVENTORY,
    MONEY_TOTAL_TYPE,
    ORDER_CHANGES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    QUANTITY_TOTAL_TYPE,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import staged

# The outcome of every write processed by order entry. Writes recorded here are never reprocessed.
ENTRY_OUTCOMES = Table(
    "entry_outcomes",
    make_fields(
        change_id=ID_TYPE,
        outcome=TEXT_TYPE,
        stock_after=QUANTITY_TOTAL_TYPE,
        alert="boolean",
    ),
    key=("change_id",),
)

MONTH_CLOSES = Table(
    "month_closes",
    make_fields(
        close_month=DATE_TYPE,
        changes=COUNT_TYPE,
        order_count=COUNT_TYPE,
        line_count=COUNT_TYPE,
        stock_quantity=QUANTITY_TOTAL_TYPE,
        summary_rows=COUNT_TYPE,
        summary_revenue=MONEY_TOTAL_TYPE,
    ),
    key=("close_month",),
)


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    received_before: DateTimeLike = LATEST
) -> DataFrame:
    """Merge order inserts, updates and deletes into the orders table, applying the latest change per order."""
    return _merge_single_entity(
        Store(spark, data_dir, store_dir), ORDER, received_before
    )


def merge_line_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    received_before: DateTimeLike = LATEST
) -> DataFrame:
    """Merge line changes into the order lines table and quarantine those missing a required value."""
    return _merge_single_entity(
        Store(spark, data_dir, store_dir), LINE, received_before
    )


def refresh_summaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the order changes and recompute only the affected days, months, quarters and years.

    Returns the summary table, with the recomputed periods flagged ``refreshed``.
    """
    store = Store(spark, data_dir, store_dir)
    with logging_failure(store):
        initialise_summaries(store)
        refreshed_periods = apply_changes(store, store.read(ORDER_CHANGES))
    return summaries.with_period_flag(
        read_summaries(store), refreshed_periods, "refreshed"
    )


def month_end_close(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Close each month in the change feed: merge changes, book stock, refresh summaries and record control totals.

    Each month is committed atomically, so a rerun resumes at the first unclosed month.
    A closed month is reprocessed if it has since received more changes.
    """
    store = Store(spark, data_dir, store_dir)
    change_feed = store.read(ORDER_CHANGES)
    by_month = change_feed.groupBy(
        period_start(MONTHLY, "received_at").alias("close_month")
    )
    monthly_counts = by_month.agg(F.count_distinct("change_id").alias("changes"))
    open_months = sorted(
        monthly_counts.join(
            store.read(MONTH_CLOSES), monthly_counts.columns, "left_anti"
        ).collect()
    )
    with logging_failure(store):
        initialise_summaries(store)
        for month, change_count in open_months:
            month_changes = change_feed.filter(
                in_time_range("received_at", month, next_period_start(MONTHLY, month))
            )
            with store.step():
                book_stock_movements(store, month_changes)
                apply_changes(store, month_changes)
                month_columns = {
                    "close_month": F.lit(month),
                    "changes": F.lit(change_count),
                }
                other_closes = store.read(MONTH_CLOSES).filter(
                    F.col("close_month") != month
                )
                store.replace(
                    MONTH_CLOSES,
                    other_closes.unionByName(
                        _compute_control_totals(store).withColumns(month_columns)
                    ),
                )
    return store.read(MONTH_CLOSES)


def order_entry_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate new writes against the table constraints, then book stock, raise alerts and refresh summaries.

    Each write is validated against the state of orders and lines after the preceding writes. Rejected writes are
    quarantined and not applied. Everything is committed in one transaction. Returns the outcomes of all writes
    processed so far.
    """
    store = Store(spark, data_dir, store_dir)
    validated = staged(
        entry.validate_writes(
            store.unseen(ENTRY_OUTCOMES, store.read(ORDER_CHANGES)), store.read
        )
    )
    accepted = validated.filter(F.col("outcome") == entry.OK)
    with logging_failure(store), store.step():
        quarantine_rejected_rows(
            store,
            "entry",
            (
                ORDER_CHANGES,
                validated.withColumn("reason", F.nullif("outcome", F.lit(entry.OK))),
            ),
        )
        store.append(
            ENTRY_OUTCOMES,
            validated.join(book_stock_movements(store, accepted), "change_id", "left"),
        )
        apply_changes(store, accepted, skip_outdated=False)
    return store.read(ENTRY_OUTCOMES)


def _merge_single_entity(
    store: Store, entity: Entity, received_before: DateTimeLike
) -> DataFrame:
    entity_changes = entity.changes(store.read(ORDER_CHANGES)).filter(
        F.col("received_at") < timestamp_ntz_literal(received_before)
    )
    incomplete_changes = entity_changes.withColumn(
        "reason", changes.missing_required_values(entity)
    ).dropna(subset="reason")
    with store.step():
        quarantine_rejected_rows(
            store, "merge", (ORDER_CHANGES, incomplete_changes.distinct())
        )
        merge_changes(
            store,
            entity_changes,
            [entity],
            store.partitions_of(entity.table, entity_changes),
        )
    return store.read(entity.table).drop("created_at", "updated_at")


def _compute_control_totals(store: Store) -> DataFrame:
    yearly_revenue = F.sum(
        F.when(F.col("period_type") == YEARLY, F.col("total_revenue"))
    )
    totals = union_by_name(
        [
            store.read(ORDER_HEADERS).agg(F.count("*").alias("order_count")),
            store.read(ORDER_DETAILS).agg(F.count("*").alias("line_count")),
            store.read(INVENTORY).agg(F.sum("quantity").alias("stock_quantity")),
            read_summaries(store).agg(
                F.count("*").alias("summary_rows"),
                yearly_revenue.alias("summary_revenue"),
            ),
        ]
    )
    return totals.agg(
        *(coalesce_zero(F.max(col_name)).alias(col_name) for col_name in totals.columns)
    )
