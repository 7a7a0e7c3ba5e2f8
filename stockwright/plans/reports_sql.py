"""DuckDB SQL reference queries for the exact (non-approximate) ``reports`` jobs."""

from stockwright.plans.common_sql import (
    AMOUNT,
    PRODUCT_NAMES,
    round_money_sql,
    dated_lines_sql,
    mean,
)

_SALES_METRICS = f"""
    sum(quantity)::DECIMAL(25, 3) AS total_quantity, sum(amount) AS total_revenue,
    {mean("sum(unit_price)", "count(*)", places=6)} AS avg_price
"""
_IS_CANCELLED = "coalesce(upper(trim(status, ' ')) = 'CANCELLED', false)"


def ranked_sales_sql(start: str, end: str) -> str:
    return f"""
        SELECT product_name, category_name, {_SALES_METRICS}, rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank,
               lag(sum(amount)) OVER in_time AS prev_period_revenue,
               lead(sum(amount)) OVER in_time AS next_period_revenue
        FROM {dated_lines_sql()}
        WHERE category_id IS NOT NULL AND order_date BETWEEN '{start}' AND '{end}'
        GROUP BY order_date, product_name, category_name
        WINDOW in_time AS (ORDER BY order_date, product_name, category_name)
    """


SALES_ANALYSIS = ranked_sales_sql("2022-01-01", "2024-12-31")

PRODUCT_SALES = f"""
SELECT order_date, product_name, category_name, {_SALES_METRICS}
FROM {dated_lines_sql()} WHERE category_id IS NOT NULL AND order_date BETWEEN '2022-01-01' AND '2024-12-31'
GROUP BY 1, 2, 3
"""

SALES_FACT_BUILD = f"""
SELECT order_id, product_id, order_date, date_trunc('month', order_date)::DATE AS order_month, customer_id,
       product_name, category_name, quantity, unit_price, {AMOUNT}::DECIMAL(26, 5) AS amount
FROM order_details JOIN order_headers USING (order_id) LEFT JOIN {PRODUCT_NAMES} USING (product_id)
"""

PRODUCT_MONTHLY_TREND = f"""
WITH months AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start, {_SALES_METRICS}
    FROM {dated_lines_sql()} GROUP BY 1, 2
)
SELECT m.*, rank() OVER (PARTITION BY m.month_start ORDER BY m.total_revenue DESC) AS revenue_rank,
       p.total_revenue AS prev_month_revenue, n.total_revenue AS next_month_revenue
FROM months m
LEFT JOIN months p ON p.product_id = m.product_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months n ON n.product_id = m.product_id AND n.month_start = m.month_start + INTERVAL 1 MONTH
"""

PRODUCT_ABC_CLASSES = f"""
WITH revenues AS (
    SELECT product_id, coalesce(sold, 0) AS revenue, greatest(revenue, 0) AS gain
    FROM products
    LEFT JOIN (SELECT product_id, sum({AMOUNT}) AS sold FROM order_details GROUP BY 1) USING (product_id)
)
SELECT product_id, revenue, row_number() OVER ranking AS place, sum(gain) OVER ranking AS cumulative_revenue,
       CASE WHEN gain > 0 AND (cumulative_revenue - gain) * 100 < sum(gain) OVER () * 80 THEN 'A'
            WHEN gain > 0 AND (cumulative_revenue - gain) * 100 < sum(gain) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
"""

SALES_CUBE = f"""
SELECT grouping(sales_year, category_name, ship_country)::INT AS level, sales_year, category_name, ship_country,
       count(DISTINCT order_id) AS order_count, sum(quantity)::DECIMAL(25, 3) AS total_quantity,
       {round_money_sql("sum(amount)")} AS total_revenue
FROM (SELECT *, year(order_date)::INT AS sales_year FROM {dated_lines_sql()})
GROUP BY CUBE (sales_year, category_name, ship_country)
HAVING count(*) > 0
"""

NET_ORDER_VALUE = f"""
SELECT month_start, {round_money_sql("gross")} AS gross_revenue, {round_money_sql("cancelled")} AS cancelled_revenue,
       {round_money_sql("discounts")} AS discount_amount, {round_money_sql("net")} AS net_revenue, net_orders,
       {mean("net", "net_orders")} AS avg_net_order
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS gross,
           sum(amount) FILTER ({_IS_CANCELLED}) AS cancelled,
           sum(amount * discount) FILTER (NOT {_IS_CANCELLED}) AS discounts,
           gross - coalesce(cancelled, 0) - coalesce(discounts, 0) AS net,
           count(DISTINCT order_id) FILTER (NOT {_IS_CANCELLED}) AS net_orders
    FROM {dated_lines_sql()} GROUP BY 1
)
"""

REVENUE_RUNNING_TOTALS = f"""
WITH sold AS (
    SELECT category_id, order_date::DATE AS sold_on, sum(amount) AS amount FROM {dated_lines_sql()} GROUP BY 1, 2
),
series AS (SELECT category_id, DATE '2022-01-01' + range::INT AS sales_day FROM product_categories, range(1096))
SELECT s.category_id, sales_day,
       {round_money_sql("sum(amount) FILTER (sold_on = sales_day)")} AS revenue,
       {round_money_sql("sum(amount) FILTER (sold_on > sales_day - 7)")} AS revenue_7d,
       {round_money_sql("sum(amount) FILTER (sold_on > sales_day - 28)")} AS revenue_28d,
       {round_money_sql("sum(amount) FILTER (year(sold_on) = year(sales_day))")} AS revenue_ytd,
       {round_money_sql("sum(amount) FILTER (sold_on = sales_day - 364)")} AS revenue_year_before
FROM series s LEFT JOIN sold ON sold.category_id = s.category_id AND sold_on BETWEEN sales_day - 366 AND sales_day
GROUP BY 1, 2
"""

SUPPLIER_SCORECARD = f"""
WITH sold AS (
    SELECT product_id, sum({AMOUNT}) AS amount, sum(quantity) AS sold, -sum(least(quantity, 0)) AS returned
    FROM order_details GROUP BY 1
),
held AS (SELECT product_id, sum(quantity) AS held FROM inventory GROUP BY 1)
SELECT supplier_id, count(product_id) AS product_count, count(sold) AS sold_products,
       {round_money_sql("sum(amount)")} AS revenue, coalesce(sum(returned), 0)::DECIMAL(25, 3) AS returned_quantity,
       count(*) FILTER (coalesce(held, 0) <= reorder_level) AS low_stock_products,
       first(product_id ORDER BY sold DESC, product_id) FILTER (sold IS NOT NULL) AS top_product_id
FROM suppliers LEFT JOIN products USING (supplier_id)
LEFT JOIN sold USING (product_id) LEFT JOIN held USING (product_id)
GROUP BY 1
"""

SHIPPING_PUNCTUALITY = f"""
SELECT date_trunc('month', order_date)::DATE AS month_start, ship_country, count(*) AS order_count,
       count(shipped_date) AS shipped, count(*) FILTER (shipped_date::DATE > required_date::DATE) AS late,
       count(*) FILTER (shipped_date IS NULL AND required_date < '2025-01-01') AS overdue,
       median(shipped_date::DATE - order_date::DATE) FILTER (shipped_date::DATE >= order_date::DATE) AS median_days
FROM order_headers WHERE order_date IS NOT NULL AND NOT {_IS_CANCELLED}
GROUP BY 1, 2
"""
