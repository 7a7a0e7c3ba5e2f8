"""Store maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from stockwright import schema
from stockwright.operators.changes import LINE, ORDER
from stockwright.plans import (
    catalogue,
    inspection,
    inventory,
    loader,
    orders,
    quality,
    recovery,
    refresh,
    reports,
    responses,
    routines,
    summaries,
)
from stockwright.schema import Table
from stockwright.sources.store import Store
from stockwright.streaming import live_sales

_TABLE_MODULES = (
    *(schema, catalogue, inspection, inventory, loader, orders, quality),
    *(recovery, refresh, reports, responses, routines, summaries, live_sales),
)
_DECLARED_TABLES = (
    value
    for module in _TABLE_MODULES
    for value in vars(module).values()
    if isinstance(value, Table)
)

TABLES = {
    table.name: table for table in (*_DECLARED_TABLES, ORDER.versions, LINE.versions)
}


def show_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "operation_logs",
) -> DataFrame:
    """Return the current contents of the named table."""
    if table not in TABLES:
        raise ValueError(
            f"There is no table {table}. Choose from: {', '.join(sorted(TABLES))}."
        )
    return Store(spark, data_dir, store_dir).read(TABLES[table])
