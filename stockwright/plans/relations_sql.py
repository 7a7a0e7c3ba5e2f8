"""DuckDB SQL reference queries for the ``relations`` jobs."""

from stockwright.plans.common_sql import AMOUNT

EMPLOYEE_HIERARCHY = """
WITH RECURSIVE below AS (
    SELECT employee_id, if(manager_id IS NULL, 'OK', 'BROKEN') AS chain, employee_id AS top_id, 0 AS depth
    FROM employees WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, chain, top_id, depth + 1 FROM employees e JOIN below b ON e.manager_id = b.employee_id
)
SELECT employee_id, coalesce(chain, 'RING') AS chain, top_id, depth,
       (SELECT count(*) FROM employees r WHERE r.manager_id = e.employee_id AND r.employee_id <> e.employee_id)
           AS direct_reports
FROM employees e LEFT JOIN below USING (employee_id)
"""

MANAGER_SALES_ROLLUP = f"""
WITH RECURSIVE teams AS (
    SELECT employee_id AS head, employee_id AS member FROM employees
    UNION
    SELECT head, employee_id FROM teams JOIN employees ON manager_id = member
),
own AS (
    SELECT employee_id, count(DISTINCT order_id) AS orders, coalesce(sum({AMOUNT}), 0) AS revenue
    FROM employees LEFT JOIN order_headers USING (employee_id) LEFT JOIN order_details USING (order_id)
    GROUP BY 1
)
SELECT h.employee_id, count(*) AS team_size, h.orders AS own_orders, h.revenue AS own_revenue,
       sum(m.orders)::BIGINT AS team_orders, sum(m.revenue) AS team_revenue
FROM teams JOIN own h ON h.employee_id = head JOIN own m ON m.employee_id = member
GROUP BY h.employee_id, h.orders, h.revenue
"""

CUSTOMER_DUPLICATE_GROUPS = r"""
WITH RECURSIVE keys AS (
    SELECT customer_id, translate(
        regexp_replace(email, '[ \r\n]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS link
    FROM customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS link FROM customers WHERE length(link) >= 7
),
links AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM keys a JOIN keys b USING (link)),
reached AS (
    SELECT customer_id, customer_id AS member FROM customers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""

_BASKET_ITEMS = (
    "SELECT order_id, product_id AS id FROM order_details WHERE quantity > 0"
)

BASKET_PAIRS = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY id) AS baskets FROM ({_BASKET_ITEMS}))
SELECT a.id AS product_a, b.id AS product_b, count(*) AS together, a.baskets AS orders_a, b.baskets AS orders_b,
       together / orders_a AS confidence_ab, together / orders_b AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.id < b.id
GROUP BY a.id, b.id, a.baskets, b.baskets HAVING together >= 5
"""

FREQUENT_BUNDLES = f"""
WITH items AS ({_BASKET_ITEMS}),
triples AS (
    SELECT a.order_id, a.id AS product_a, b.id AS product_b, c.id AS product_c,
           count(*) OVER (PARTITION BY a.id, b.id, c.id) AS together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.id < b.id
    JOIN items c ON b.order_id = c.order_id AND b.id < c.id
    QUALIFY together >= 5
)
SELECT DISTINCT product_a, product_b, product_c, NULL::BIGINT AS product_d, together FROM triples
UNION ALL
SELECT product_a, product_b, product_c, id, count(*) FROM triples JOIN items USING (order_id)
WHERE id > product_c GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
"""
