"""DuckDB SQL equivalents of the ``orders`` jobs."""

from stockwright.plans.common_sql import (
    round_money_sql,
    dated_lines_sql,
    explode_periods_sql,
    merged_lines_sql,
    merged_orders_sql,
    movements_sql,
)
from stockwright.plans.summaries_sql import all_summaries_sql

MERGE_ORDER_CHANGES = f"SELECT * FROM {merged_orders_sql()}"

MERGE_LINE_CHANGES = f"SELECT * FROM {merged_lines_sql()}"

_AFFECTED_DATES = f"""(
    SELECT order_date FROM order_headers SEMI JOIN order_changes USING (order_id)
    UNION
    SELECT order_date FROM {merged_orders_sql()} SEMI JOIN order_changes USING (order_id)
)"""

REFRESH_SUMMARIES = f"""
SELECT s.*, t.period_type IS NOT NULL AS refreshed
FROM {all_summaries_sql(merged_orders_sql(), merged_lines_sql())} s
LEFT JOIN (SELECT DISTINCT period_type, period_start FROM {explode_periods_sql(_AFFECTED_DATES)}) t
USING (period_type, period_start)
"""

_CHANGES_THROUGH_MONTH_END = "(SELECT DISTINCT * FROM order_changes WHERE received_at < close_month + INTERVAL 1 MONTH)"

MONTH_END_CLOSE = f"""
SELECT close_month, changes,
       (SELECT count(*) FROM {merged_orders_sql(_CHANGES_THROUGH_MONTH_END)}) AS order_count,
       (SELECT count(*) FROM {merged_lines_sql(_CHANGES_THROUGH_MONTH_END)}) AS line_count,
       (SELECT coalesce(sum(quantity), 0) FROM inventory)::DECIMAL(25, 3) - (
           SELECT coalesce(sum(quantity), 0) FROM {movements_sql(_CHANGES_THROUGH_MONTH_END)}
           WHERE EXISTS (FROM warehouses) AND product_id NOT IN (
               SELECT product_id FROM inventory
               WHERE quantity IS NULL AND warehouse_id = (SELECT min(warehouse_id) FROM warehouses)
           )
       )::DECIMAL(25, 3) AS stock_quantity,
       summary_rows, summary_revenue
FROM (
    SELECT date_trunc('month', received_at)::DATE AS close_month, count(DISTINCT change_id) AS changes
    FROM order_changes GROUP BY 1
), LATERAL (
    SELECT count(*) AS summary_rows, {round_money_sql("sum(revenue) FILTER (period_type = 'YEARLY')")} AS summary_revenue
    FROM (
        SELECT period_type, round(sum(amount), 2) AS revenue
        FROM {explode_periods_sql(dated_lines_sql(merged_orders_sql(_CHANGES_THROUGH_MONTH_END), merged_lines_sql(_CHANGES_THROUGH_MONTH_END)))}
        GROUP BY period_type, period_start HAVING count(category_id) > 0
    )
)
"""
