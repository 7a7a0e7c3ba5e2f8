"""DuckDB reference queries for the output of the ``live_sales`` services after processing an entire feed."""

from stockwright.plans.common_sql import (
    AMOUNT,
    DISTINCT_CHANGES,
    PRODUCT_NAMES,
    round_money_sql,
)

_INSERTED_LINES = f"(SELECT *, {AMOUNT}::DECIMAL(26, 5) AS amount FROM {DISTINCT_CHANGES} WHERE entity = 'LINE' AND op = 'INSERT')"

STREAM_SALES_LINES = f"""
SELECT l.change_id AS line_change_id, o.change_id AS order_change_id, l.order_id, o.order_date, l.product_id,
       product_name, category_name, amount
FROM {_INSERTED_LINES} l JOIN {DISTINCT_CHANGES} o USING (order_id) LEFT JOIN {PRODUCT_NAMES} n ON n.product_id = l.product_id
WHERE o.entity = 'ORDER' AND o.op = 'INSERT' AND l.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 24 HOUR
"""

STREAM_HOURLY_DEMAND = f"""
SELECT category_id, date_trunc('hour', changed_at) AS hour_start, count(*) AS line_count,
       sum(quantity)::DECIMAL(25, 3) AS total_quantity, {round_money_sql("sum(amount)")} AS total_revenue
FROM {_INSERTED_LINES} JOIN {PRODUCT_NAMES} USING (product_id)
WHERE amount IS NOT NULL AND category_id IS NOT NULL
GROUP BY 1, 2
"""
