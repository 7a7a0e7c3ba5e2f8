"""DuckDB reference queries for the output of the ``tables`` services after processing an entire feed."""

from stockwright.plans.catalogue_sql import UPDATE_PRODUCTS
from stockwright.plans.common_sql import merged_lines_sql, merged_orders_sql
from stockwright.plans.inventory_sql import APPLY_INVENTORY, alerts_sql
from stockwright.plans.summaries_sql import all_summaries_sql

STREAM_INVENTORY = f"SELECT * EXCLUDE (created) FROM ({APPLY_INVENTORY})"

STREAM_LOW_STOCK_ALERTS = (
    f"SELECT * EXCLUDE (warehouse_id, user_name) FROM {alerts_sql('received_at')}"
)

STREAM_SUMMARIES = (
    f"SELECT * FROM {all_summaries_sql(merged_orders_sql(), merged_lines_sql())}"
)

STREAM_PRODUCT_UPDATES = f"SELECT * EXCLUDE (updates) FROM ({UPDATE_PRODUCTS})"
