"""Streaming services that compute real-time sales from the inserts in the order change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import to_money_total, line_amount
from stockwright.functions.periods import truncate_to_hour, timestamp_ntz_literal
from stockwright.operators.changes import LINE, ORDER
from stockwright.operators.sales import filter_categorised
from stockwright.plans.common import read_product_names
from stockwright.schema import (
    AMOUNT_TYPE,
    COUNT_TYPE,
    EXACT_TOTAL_TYPE,
    ID_TYPE,
    TIMESTAMP_TYPE,
    ORDER_CHANGES,
    QUANTITY_TOTAL_TYPE,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import materialize, staged
from stockwright.streaming.service import Service

JOIN_WINDOW = timedelta(hours=24)

# Join state: all order and line inserts seen so far, since any of them may still match a late row.
SEEN_INSERTS = Table(
    "seen_inserts",
    make_fields(
        change_id=ID_TYPE,
        changed_at=TIMESTAMP_TYPE,
        entity=TEXT_TYPE,
        order_id=ID_TYPE,
        order_date=TIMESTAMP_TYPE,
        product_id=ID_TYPE,
        amount=AMOUNT_TYPE,
    ),
    key=("change_id",),
)

LIVE_SALES_LINES = Table(
    "live_sales_lines",
    make_fields(
        line_change_id=ID_TYPE,
        order_change_id=ID_TYPE,
        order_id=ID_TYPE,
        order_date=TIMESTAMP_TYPE,
        product_id=ID_TYPE,
        product_name=TEXT_TYPE,
        category_name=TEXT_TYPE,
        amount=AMOUNT_TYPE,
    ),
    key=("line_change_id", "order_change_id"),
)

HOURLY_DEMAND = Table(
    "hourly_demand",
    make_fields(
        category_id=ID_TYPE,
        hour_start=TIMESTAMP_TYPE,
        line_count=COUNT_TYPE,
        total_quantity=QUANTITY_TOTAL_TYPE,
        total_revenue=EXACT_TOTAL_TYPE,
    ),
    key=("category_id", "hour_start"),
    partition="trunc(date(hour_start), 'month')",
)


def stream_sales_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join line inserts to order inserts written up to 24 hours earlier, regardless of arrival order.

    Lateness is unbounded on both sides, so the join state is kept in a table rather than in operator state.
    Each micro-batch reads only the state within 24 hours of its own event-time range.
    """
    store = Store(spark, data_dir, store_dir)

    def select_inserts(changes: DataFrame) -> DataFrame:
        inserts = changes.filter(
            (F.col("op") == "INSERT") & F.col("entity").isin(ORDER.name, LINE.name)
        )
        return inserts.withColumn("amount", line_amount()).select(*SEEN_INSERTS.columns)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        new_inserts = staged(store.unseen(SEEN_INSERTS, batch).distinct())
        min_ts, max_ts = new_inserts.agg(
            F.min("changed_at"), F.max("changed_at")
        ).first()
        if min_ts is None:
            return
        in_join_window = F.col("changed_at").between(
            timestamp_ntz_literal(min_ts) - JOIN_WINDOW,
            timestamp_ntz_literal(max_ts) + JOIN_WINDOW,
        )
        seen_inserts = store.read(SEEN_INSERTS).filter(in_join_window)
        joined = _join_lines_to_orders(
            new_inserts, new_inserts.unionByName(seen_inserts)
        ).union(_join_lines_to_orders(seen_inserts, new_inserts))
        with store.step():
            store.append(SEEN_INSERTS, new_inserts)
            store.append(
                LIVE_SALES_LINES,
                joined.join(read_product_names(store), "product_id", "left"),
            )

    Service(store, "sales_lines", join_batch).follow(
        ORDER_CHANGES, feed_dir, interval, prepare=select_inserts
    )
    return store.read(LIVE_SALES_LINES)


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate line inserts into hourly demand per category. Late lines update their event-time hour."""
    store = Store(spark, data_dir, store_dir)
    key_columns = list(HOURLY_DEMAND.key)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in HOURLY_DEMAND.columns
        if name not in key_columns
    ]

    def prepare_line_inserts(changes: DataFrame) -> DataFrame:
        lines = LINE.changes(changes, "INSERT").select(
            "change_id",
            "product_id",
            truncate_to_hour("changed_at").alias("hour_start"),
            F.lit(1).alias("line_count"),
            F.col("quantity").alias("total_quantity"),
            line_amount().alias("total_revenue"),
        )
        return lines.dropna().dropDuplicates(["change_id"])

    def upsert_demand(lines: DataFrame, batch_id: int) -> None:
        if batch_id < (store.mark("hourly_demand/next_batch") or 0):
            return
        by_category = lines.join(
            filter_categorised(read_product_names(store)), "product_id"
        ).groupBy(*key_columns)
        batch_totals = materialize(by_category.agg(*sum_exprs))
        partitions = store.partitions_of(HOURLY_DEMAND, batch_totals)
        existing_totals = store.read(HOURLY_DEMAND, partitions).join(
            batch_totals, key_columns, "left_semi"
        )
        with store.step():
            store.upsert(
                HOURLY_DEMAND,
                batch_totals.unionByName(existing_totals)
                .groupBy(*key_columns)
                .agg(*sum_exprs),
                partitions,
            )
            store.set_mark("hourly_demand/next_batch", batch_id + 1)

    Service(store, "hourly_demand", upsert_demand).follow(
        ORDER_CHANGES, feed_dir, interval, prepare=prepare_line_inserts
    )
    return store.read(HOURLY_DEMAND).withColumn(
        "total_revenue", to_money_total(F.col("total_revenue"))
    )


def _join_lines_to_orders(line_source: DataFrame, order_source: DataFrame) -> DataFrame:
    """Range-join lines to orders. The day is part of the join key to limit fan-out from heavily reused order ids."""
    lines = line_source.filter(F.col("entity") == LINE.name).selectExpr(
        "order_id",
        "date(changed_at) AS day",
        "change_id AS line_change_id",
        "changed_at",
        "product_id",
        "amount",
    )
    orders = (
        order_source.filter(F.col("entity") == ORDER.name)
        .selectExpr(
            "order_id",
            "change_id AS order_change_id",
            "changed_at AS opens",
            "order_date",
        )
        .withColumn("closes", F.col("opens") + JOIN_WINDOW)
        .withColumn("day", F.expr("explode(sequence(date(opens), date(closes)))"))
    )
    return lines.join(orders, ["order_id", "day"]).filter(
        "changed_at BETWEEN opens AND closes"
    )
