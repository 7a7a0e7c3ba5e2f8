"""Input readers and side outputs shared by multiple jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.periods import (
    EARLIEST,
    LATEST,
    DateTimeLike,
    as_date,
    timestamp_ntz_literal,
)
from stockwright.functions.planning import row_index_in_partition
from stockwright.operators import sales
from stockwright.operators.constraints import to_quarantine_rows
from stockwright.operators.groups import union_by_name
from stockwright.schema import (
    DELETED_RECORDS_ARCHIVE,
    OPERATION_LOGS,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REJECTED_ROWS,
    SALES_FACTS,
    Table,
)
from stockwright.sources.store import Store
from stockwright.staging import parallelism

# Source tables for all summaries and sales reports.
SALES_TABLES = (ORDER_HEADERS, ORDER_DETAILS, PRODUCTS, PRODUCT_CATEGORIES)

_FACTS_SOURCE_VERSION_KEY = "sales_facts/built_from"
_IDS_PER_WRITE = 10**12


def read_dated_lines(
    store: Store,
    *order_columns: str,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    end_included: bool = False,
) -> DataFrame:
    """Return order lines dated from ``start`` up to ``end``. Omit a bound to leave that side unbounded.

    Reads the matching monthly partitions of the fact table if it is up to date and has all ``order_columns``.
    Otherwise, falls back to joining orders and lines.
    """
    order_date = F.col("order_date")
    date_filter = order_date.isNotNull()
    if start is not None:
        date_filter &= order_date >= timestamp_ntz_literal(start)
    if end is not None:
        date_filter &= (
            order_date <= timestamp_ntz_literal(end)
            if end_included
            else order_date < timestamp_ntz_literal(end)
        )
    facts_current = store.mark(_FACTS_SOURCE_VERSION_KEY) == store.state_of(
        ORDER_HEADERS, ORDER_DETAILS
    )
    if not facts_current or not set(order_columns) <= set(SALES_FACTS.columns):
        return sales.join_order_dates(
            store.read(ORDER_HEADERS).filter(date_filter),
            store.read(ORDER_DETAILS),
            *order_columns,
        )
    lower_bound = str(as_date(start or EARLIEST).replace(day=1))
    upper_bound = str(as_date(end or LATEST))
    facts = store.read(
        SALES_FACTS,
        [
            month
            for month in store.partitions(SALES_FACTS)
            if lower_bound <= month <= upper_bound
        ],
    )
    return facts.filter(date_filter).select(
        *sales.LINE_COLUMNS, "amount", "order_date", *order_columns
    )


def mark_facts_current(store: Store) -> None:
    """Mark the fact table as up to date. Any later write to orders or lines invalidates the marker."""
    store.set_mark(
        _FACTS_SOURCE_VERSION_KEY, store.state_of(ORDER_HEADERS, ORDER_DETAILS)
    )


def read_product_names(store: Store) -> DataFrame:
    return sales.join_product_categories(
        store.read(PRODUCTS), store.read(PRODUCT_CATEGORIES)
    )


def read_valued_orders(store: Store) -> DataFrame:
    return sales.with_order_values(store.read(ORDER_HEADERS), store.read(ORDER_DETAILS))


def quarantine_rejected_rows(
    store: Store, check_name: str, *validated_tables: tuple[Table, DataFrame]
) -> None:
    """Append rows with a rejection ``reason`` to ``rejected_rows``, at most once per check."""
    store.append_missing(
        REJECTED_ROWS,
        union_by_name(
            to_quarantine_rows(df, table, check_name) for table, df in validated_tables
        ),
    )


def log_events(store: Store, entries: DataFrame) -> None:
    """Append new events to the operation log. All jobs log through this function, so no event is logged twice."""
    with store.step():
        store.append(
            OPERATION_LOGS,
            with_surrogate_ids(store, store.unseen(OPERATION_LOGS, entries), "log_id"),
        )


def archive(store: Store, archive_rows: DataFrame) -> None:
    with store.step():
        store.append(
            DELETED_RECORDS_ARCHIVE,
            with_surrogate_ids(store, archive_rows, "archive_id"),
        )


def with_surrogate_ids(store: Store, df: DataFrame, id_column: str) -> DataFrame:
    """Assign write-once rows surrogate IDs above all earlier ones. IDs have gaps: each of n partitions takes every nth ID."""
    start_id = store.mark(f"next_id/{id_column}") or 1
    store.set_mark(f"next_id/{id_column}", start_id + _IDS_PER_WRITE)
    num_partitions = parallelism(store.spark)
    return df.coalesce(num_partitions).withColumn(
        id_column,
        row_index_in_partition() * num_partitions
        + F.spark_partition_id()
        + F.lit(start_id),
    )


def get_id_high_water_mark(store: Store, table: Table, at_least: int | None = 0) -> int:
    """Return the maximum of the table's stored IDs, previously issued IDs and ``at_least``, or 0 if there are none."""
    max_stored_id = store.read(table).agg(F.max(table.key[0])).first()[0]
    candidates = (max_stored_id, store.mark(f"last_id/{table.name}"), at_least)
    return max((value for value in candidates if value is not None), default=0)


def save_id_high_water_mark(store: Store, table: Table, high_water_mark: int) -> None:
    """Persist the highest issued ID so that IDs are never reused, even after rows are deleted."""
    store.set_mark(f"last_id/{table.name}", high_water_mark)
