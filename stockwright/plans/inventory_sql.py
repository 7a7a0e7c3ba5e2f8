"""DuckDB SQL equivalents of the ``inventory`` jobs."""

from stockwright.plans.common_sql import (
    AMOUNT,
    DISTINCT_CHANGES,
    round_money_sql,
    dated_lines_sql,
    merged_lines_sql,
    movements_sql,
)

_DEFAULT_WAREHOUSE_ID = "(SELECT min(warehouse_id) FROM warehouses)"


def alerts_sql(timestamp_col: str) -> str:
    return f"""(
        SELECT change_id, m.product_id, {_DEFAULT_WAREHOUSE_ID} AS warehouse_id, {timestamp_col}, user_name,
               (if(i.product_id IS NULL, 0, i.quantity) - sum(m.quantity) OVER so_far)::DECIMAL(25, 3) AS stock_after,
               reorder_level
        FROM {movements_sql()} m JOIN products USING (product_id)
        LEFT JOIN (FROM inventory WHERE warehouse_id = {_DEFAULT_WAREHOUSE_ID}) i ON i.product_id = m.product_id
        WHERE {_DEFAULT_WAREHOUSE_ID} IS NOT NULL
        WINDOW so_far AS (PARTITION BY m.product_id ORDER BY {timestamp_col}, change_id)
        QUALIFY stock_after <= reorder_level AND (i.product_id IS NOT NULL OR row_number() OVER so_far > 1)
    )"""


APPLY_INVENTORY = f"""
SELECT warehouse_id, product_id,
       (if(i.product_id IS NULL, 0, i.quantity) - coalesce(moved, 0))::DECIMAL(25, 3) AS quantity,
       coalesce(m.bookings, 0) AS movements, i.product_id IS NULL AS created
FROM inventory i FULL JOIN (
    SELECT {_DEFAULT_WAREHOUSE_ID} AS warehouse_id, product_id, sum(quantity) AS moved, count(*) AS bookings
    FROM {movements_sql()} WHERE {_DEFAULT_WAREHOUSE_ID} IS NOT NULL GROUP BY product_id
) m USING (warehouse_id, product_id)
"""

LOW_STOCK_ALERTS = f"SELECT * EXCLUDE (user_name) FROM {alerts_sql('changed_at')}"

DAILY_STOCK_LEVELS = f"""
SELECT m.product_id, stock_day,
       coalesce(sum(m.quantity) FILTER (changed_at::DATE = stock_day), 0)::DECIMAL(25, 3) AS moved,
       (opening - coalesce(sum(m.quantity) FILTER (changed_at::DATE <= stock_day), 0))::DECIMAL(25, 3) AS closing_stock,
       coalesce(closing_stock <= reorder_level, false) AS low
FROM {movements_sql()} m
JOIN (
    SELECT p.product_id, reorder_level, if(i.product_id IS NULL, 0, i.quantity) AS opening
    FROM products p LEFT JOIN (FROM inventory WHERE warehouse_id = {_DEFAULT_WAREHOUSE_ID}) i USING (product_id)
) USING (product_id),
(SELECT DATE '2025-01-01' + range::INT AS stock_day FROM range(59))
GROUP BY m.product_id, stock_day, opening, reorder_level
"""

STOCK_DRIFT = f"""
SELECT product_id, coalesce(moved, 0)::DECIMAL(25, 3) AS booked,
       (coalesce(merged, 0) - coalesce(held, 0))::DECIMAL(25, 3) AS ordered,
       (booked - ordered)::DECIMAL(25, 3) AS drift
FROM products
LEFT JOIN (SELECT product_id, sum(quantity) AS moved FROM {movements_sql()} GROUP BY 1) USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) AS merged FROM {merged_lines_sql()} GROUP BY 1) USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) AS held FROM order_details GROUP BY 1) USING (product_id)
WHERE product_id IN (SELECT product_id FROM order_changes WHERE entity = 'LINE')
"""

WAREHOUSE_ALLOCATION = f"""
WITH demands AS (
    SELECT change_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS upto
    FROM {DISTINCT_CHANGES} WHERE entity = 'LINE' AND op = 'INSERT' AND product_id IS NOT NULL AND quantity > 0
),
supplies AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY warehouse_id) AS upto
    FROM inventory WHERE quantity > 0
),
shares AS (
    SELECT change_id, warehouse_id, product_id,
           least(d.upto, s.upto) - greatest(d.upto - d.quantity, s.upto - s.quantity) AS taken
    FROM demands d JOIN supplies s USING (product_id)
    UNION ALL
    SELECT change_id, NULL, product_id, least(quantity, upto - coalesce(supply, 0))
    FROM demands LEFT JOIN (SELECT product_id, max(upto) AS supply FROM supplies GROUP BY 1) USING (product_id)
)
SELECT change_id, warehouse_id, product_id, taken::DECIMAL(15, 3) AS quantity FROM shares WHERE taken > 0
"""

STOCK_RECONCILIATION = """
SELECT product_id, any_value(units_in_stock) AS catalogue_stock, count(warehouse_id) AS stock_rows,
       sum(quantity)::DECIMAL(25, 3) AS warehouse_stock,
       (warehouse_stock - catalogue_stock)::DECIMAL(25, 3) AS difference,
       CASE WHEN count(product_name) = 0 THEN 'NO_PRODUCT'
            WHEN stock_rows = 0 THEN 'NO_STOCK_ROW'
            WHEN catalogue_stock IS NULL OR count(quantity) < stock_rows THEN 'UNKNOWN'
            WHEN difference = 0 THEN 'MATCH'
            ELSE 'MISMATCH' END AS status
FROM (FROM products FULL JOIN inventory USING (product_id))
GROUP BY product_id
"""

REORDER_SUGGESTIONS = f"""
WITH needs AS (
    SELECT product_id, supplier_id, coalesce(held, 0)::DECIMAL(25, 3) AS on_hand,
           greatest(coalesce(sold, 0), 0)::DECIMAL(25, 3) AS demand_90d,
           3 * (coalesce(reorder_level, 0) - on_hand - coalesce(units_on_order, 0)) + demand_90d AS triple_shortfall
    FROM products
    LEFT JOIN (SELECT product_id, sum(quantity) AS held FROM inventory GROUP BY 1) USING (product_id)
    LEFT JOIN (
        SELECT product_id, sum(quantity) AS sold FROM {dated_lines_sql()}
        WHERE order_date::DATE BETWEEN '2024-10-03' AND '2024-12-31' GROUP BY 1
    ) USING (product_id)
    WHERE discontinued IS DISTINCT FROM 1
)
SELECT * EXCLUDE (triple_shortfall), (((triple_shortfall * 1000)::HUGEINT + 2999) // 3000)::BIGINT AS order_quantity,
       90 * on_hand / nullif(demand_90d, 0) AS days_of_cover
FROM needs WHERE triple_shortfall > 0
"""

STOCK_VALUATION = f"""
WITH selling AS (SELECT product_id FROM {dated_lines_sql()} WHERE quantity > 0 AND year(order_date) = 2024)
SELECT warehouse_id, category_id, count(*) AS stock_rows, count(*) FILTER (quantity < 0) AS negative_rows,
       count(*) FILTER (quantity IS NULL) AS unknown_rows,
       {round_money_sql(f"sum({AMOUNT}) FILTER (quantity > 0)")} AS stock_value,
       {round_money_sql(f"sum({AMOUNT}) FILTER (quantity > 0 AND product_id NOT IN (FROM selling))")} AS idle_value
FROM inventory JOIN products USING (product_id)
GROUP BY 1, 2
"""
