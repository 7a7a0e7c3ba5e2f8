"""Batch validation of writes to orders and order lines, equivalent to a database applying them sequentially.

A key exists if the last write that could affect its existence was a valid insert, or if it is stored and there is no
such write. This is a running value, which ``ordering.with_window_measures`` computes in parallel even for one very
large order. The only circular dependency is deleting an order: the order must have no lines, and lines require their
order. Order deletes are therefore assumed to fail at first and resolved by fixed-point iteration. This is monotonic:
a successful delete can only make more deletes succeed, and only the affected order is revalidated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.changes import (
    LINE,
    ORDER,
    VERSION_COLUMNS,
    change_violations,
    prune_to_feed_buckets,
)
from stockwright.operators.constraints import with_parent_exists
from stockwright.operators.groups import join_group_values, union_by_name
from stockwright.operators.ordering import (
    lead_value,
    last_non_null,
    running_sum,
    with_window_measures,
)
from stockwright.schema import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    Table,
)
from stockwright.staging import staged

OK = "OK"

# The ``op`` of events that represent stored rows. Their timestamp is null, so they sort first.
_STORED = "STORED"
_EVENT_COLUMNS = [
    "order_id",
    "product_id",
    *VERSION_COLUMNS,
    "entity",
    "op",
    "valid",
    "has_parents",
    "stored_lines",
    "empties",
]


def validate_writes(
    feed: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the feed's deduplicated writes, each with its ``outcome`` against the tables from ``read_table``.

    The outcome is the first match among ``NOT_FOUND`` (an update or delete of a missing key), ``BAD_VALUE``,
    ``DUPLICATE`` (an insert of an existing key), ``NO_PARENT``, ``HAS_LINES`` (a delete of a non-empty order) and ``OK``.
    """
    writes = staged(
        union_by_name(entity.changes(feed) for entity in (ORDER, LINE)).distinct()
    )
    events = staged(_build_events(writes, read_table))
    resolved_dfs = []
    while True:
        replayed = _replay_events(events)
        unresolved_order_ids = staged(
            replayed.filter("newly_empties AND next_change IS NOT NULL")
            .select("order_id")
            .distinct()
        )
        resolved_dfs.append(
            join_group_values(replayed, unresolved_order_ids, ["order_id"], "left_anti")
        )
        if unresolved_order_ids.isEmpty():
            return writes.join(
                union_by_name(resolved_dfs).select(
                    "change_id", _write_outcome().alias("outcome")
                ),
                "change_id",
            )
        events = staged(
            join_group_values(
                replayed, unresolved_order_ids, ["order_id"], "left_semi"
            ).select(*_EVENT_COLUMNS)
        )


def _build_events(
    writes: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Union the writes, flagged with their time-independent checks, with the stored state of their orders."""
    flagged_writes = writes.withColumn(
        "valid", (F.col("op") == "DELETE") | change_violations().isNull()
    )
    for parent in (CUSTOMERS, EMPLOYEES, PRODUCTS):
        flagged_writes = with_parent_exists(
            flagged_writes,
            parent.key[0],
            read_table(parent).select(*parent.key),
            f"in_{parent.name}",
        )
    has_parents = F.expr(
        "if(entity = 'LINE', in_products,"
        " (customer_id IS NULL OR in_customers) AND (employee_id IS NULL OR in_employees))"
    )
    order_ids = writes.select("order_id").distinct()
    orders, lines = (
        prune_to_feed_buckets(read_table(table), writes).join(
            order_ids, "order_id", "left_semi"
        )
        for table in (ORDER_HEADERS, ORDER_DETAILS)
    )
    line_keys = LINE.changes(writes).select(*LINE.key).distinct()
    stored_dfs = [
        orders.select("order_id", F.lit(ORDER.name).alias("entity")),
        lines.join(line_keys, LINE.key, "left_semi").select(
            *LINE.key, F.lit(LINE.name).alias("entity")
        ),
        lines.groupBy("order_id").agg(F.count("*").alias("stored_lines")),
    ]
    events = union_by_name(
        [
            flagged_writes.withColumn("has_parents", has_parents),
            union_by_name(stored_dfs).withColumn("op", F.lit(_STORED)),
        ]
    )
    return events.withColumn("empties", F.lit(False)).select(*_EVENT_COLUMNS)


def _replay_events(events: DataFrame) -> DataFrame:
    """Compute the state at each event, assuming that exactly the order deletes flagged ``empties`` find no lines."""
    is_order, is_line = (F.col("entity") == entity.name for entity in (ORDER, LINE))
    is_stored = F.col("op") == _STORED
    is_delete = F.col("op") == "DELETE"
    is_valid_insert = (F.col("op") == "INSERT") & F.col("valid") & F.col("has_parents")

    order_exists_after = F.when(is_order & (is_stored | is_valid_insert), True).when(
        F.col("empties"), False
    )
    events = staged(
        with_window_measures(
            events,
            ORDER.key,
            VERSION_COLUMNS,
            had_order=last_non_null(order_exists_after, include_own=False),
        ).fillna(False)
    )

    adds_line = is_line & is_valid_insert & F.col("had_order")
    line_exists_after = F.when(is_line & is_stored | adds_line, True).when(
        is_line & is_delete, False
    )
    events = staged(
        with_window_measures(
            events,
            LINE.key,
            VERSION_COLUMNS,
            had_line=last_non_null(line_exists_after, include_own=False),
        ).fillna(False)
    )

    line_count_delta = F.when(adds_line & ~F.col("had_line"), 1).when(
        is_line & is_delete & F.col("had_line"), -1
    )
    measures = {
        "lines": running_sum(F.coalesce(line_count_delta, "stored_lines")),
        "next_change": lead_value(F.col("change_id")),
    }
    deletes_empty_order = (is_order & is_delete & (F.col("lines") == 0)).eqNullSafe(
        True
    )
    delete_flags = {
        "newly_empties": deletes_empty_order & ~F.col("empties") & F.col("had_order"),
        "empties": deletes_empty_order,
    }
    return staged(
        with_window_measures(
            events, ORDER.key, VERSION_COLUMNS, **measures
        ).withColumns(delete_flags)
    )


def _write_outcome() -> Column:
    is_order = F.col("entity") == ORDER.name
    is_insert = F.col("op") == "INSERT"
    is_delete = F.col("op") == "DELETE"
    key_exists = F.when(is_order, F.col("had_order")).otherwise(F.col("had_line"))
    return (
        F.when(~is_insert & ~key_exists, "NOT_FOUND")
        .when(~F.col("valid"), "BAD_VALUE")
        .when(is_insert & key_exists, "DUPLICATE")
        .when(
            ~is_delete & ~(F.col("has_parents") & (is_order | F.col("had_order"))),
            "NO_PARENT",
        )
        .when(is_order & is_delete & (F.col("lines") > 0), "HAS_LINES")
        .otherwise(OK)
    )
