"""DuckDB SQL reference queries for the ``catalogue`` jobs."""

from stockwright.plans.common_sql import DISTINCT_CHANGES, DISTINCT_REQUESTS

_REQUEST_ORDER_BY = "ORDER BY requested_at, request_id"

_UPDATES = f"""(
    SELECT request_id, requested_at, product_id, nullif(product_name, '') AS product_name,
           TRY_CAST(round(unit_price, 2) AS DECIMAL(10, 2)) AS unit_price, units_in_stock
    FROM {DISTINCT_REQUESTS}
    WHERE op = 'UPDATE' AND product_id IN (SELECT product_id FROM products)
      AND coalesce(length(product_name), 0) <= 100 AND coalesce(abs(round(unit_price, 2)), 0) < 100000000
)"""

_LINE_COUNT = "(SELECT count(*) FROM order_details d WHERE d.product_id = p.product_id)"


def _product_code_sql(sequence_expr: str) -> str:
    return f"upper(category_name[:3] || company_name[:3]) || lpad(({sequence_expr})::TEXT, 4, '0')"


ADD_PRODUCTS = f"""
WITH judged AS (
    SELECT r.*, category_name, company_name,
           CASE WHEN unit_price <= 0 THEN 'BAD_PRICE'
                WHEN category_name IS NULL THEN 'NO_CATEGORY'
                WHEN company_name IS NULL THEN 'NO_SUPPLIER'
                WHEN length(product_name) BETWEEN 1 AND 100 AND round(unit_price, 2) < 100000000 THEN 'OK'
                ELSE 'BAD_VALUE' END AS status
    FROM {DISTINCT_REQUESTS} r LEFT JOIN product_categories USING (category_id) LEFT JOIN suppliers USING (supplier_id)
    WHERE op = 'ADD'
),
drawn AS (
    SELECT *, (SELECT greatest(max(product_id), 0) FROM products) + 2 * row_number() OVER ({_REQUEST_ORDER_BY}) - 1 AS n
    FROM judged WHERE status = 'OK'
)
SELECT request_id, status, n + 1 AS product_id, {_product_code_sql("n")} AS product_code, product_name,
       round(unit_price, 2)::DECIMAL(10, 2) AS unit_price,
       coalesce(units_in_stock, 0) AS units_in_stock, coalesce(reorder_level, 0) AS reorder_level
FROM drawn
UNION ALL BY NAME
SELECT request_id, status FROM judged WHERE status <> 'OK'
"""

UPDATE_PRODUCTS = f"""
SELECT product_id,
       coalesce(any_value(u.product_name ORDER BY requested_at DESC, request_id DESC), p.product_name) AS product_name,
       coalesce(any_value(u.unit_price ORDER BY requested_at DESC, request_id DESC), p.unit_price) AS unit_price,
       coalesce(any_value(u.units_in_stock ORDER BY requested_at DESC, request_id DESC), p.units_in_stock)
           AS units_in_stock,
       count(request_id) AS updates, coalesce(max(requested_at), p.updated_at) AS updated_at
FROM products p LEFT JOIN {_UPDATES} u USING (product_id)
GROUP BY product_id, p.product_name, p.unit_price, p.units_in_stock, p.updated_at
"""

DELETE_PRODUCTS = f"""
SELECT request_id, product_id,
       CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'NOT_FOUND'
            WHEN product_id IN (SELECT product_id FROM order_details UNION SELECT product_id FROM inventory)
                THEN 'BLOCKED'
            WHEN row_number() OVER (PARTITION BY product_id {_REQUEST_ORDER_BY}) = 1 THEN 'OK'
            ELSE 'NOT_FOUND' END AS status
FROM {DISTINCT_REQUESTS} WHERE op = 'DELETE'
"""

ASSIGN_IDS = f"""
WITH adds AS (FROM {DISTINCT_REQUESTS} WHERE op = 'ADD'),
highest AS (SELECT coalesce(max(product_id), 0) FROM (FROM products UNION ALL BY NAME FROM adds))
SELECT request_id,
       coalesce(a.product_id, (FROM highest) + row_number() OVER (PARTITION BY a.product_id {_REQUEST_ORDER_BY})) AS product_id,
       a.product_id IS NULL AS "generated"
FROM adds a
"""

PRODUCT_CODES = f"""
WITH judged AS (
    SELECT product_id, category_name, company_name,
           CASE WHEN category_name IS NULL THEN 'NO_CATEGORY' WHEN company_name IS NULL THEN 'NO_SUPPLIER'
                ELSE 'OK' END AS status
    FROM products LEFT JOIN product_categories USING (category_id) LEFT JOIN suppliers USING (supplier_id)
),
coded AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS sequence_number,
           {_product_code_sql("sequence_number")} AS product_code
    FROM judged WHERE status = 'OK'
)
SELECT product_id, status, sequence_number, product_code,
       nullif(count(product_code) OVER (PARTITION BY product_code), 0) AS code_uses
FROM judged LEFT JOIN coded USING (product_id)
"""

BLOCKED_DELETES = f"""
SELECT *, line_count + stock_rows > 0 AS blocked
FROM (
    SELECT product_id, {_LINE_COUNT} AS line_count,
           (SELECT count(*) FROM inventory i WHERE i.product_id = p.product_id) AS stock_rows
    FROM products p
)
"""

DUPLICATE_PRODUCTS = f"""
SELECT product_id, first_value(product_id) OVER (alike ORDER BY line_count DESC, product_id) AS survivor_id,
       count(*) OVER alike AS group_size, line_count
FROM (SELECT *, {_LINE_COUNT} AS line_count FROM products p)
WINDOW alike AS (PARTITION BY regexp_replace(trim(lower(product_name), ' '), ' +', ' ', 'g'), supplier_id)
QUALIFY group_size > 1
"""

PRODUCT_HISTORY = f"""
WITH states AS (
    SELECT product_id, requested_at, request_id,
           last_value(product_name IGNORE NULLS) OVER so_far AS name,
           last_value(unit_price IGNORE NULLS) OVER so_far AS price
    FROM (SELECT product_id, product_name, unit_price FROM products UNION ALL BY NAME FROM {_UPDATES})
    WINDOW so_far AS (PARTITION BY product_id ORDER BY requested_at NULLS FIRST, request_id)
),
versions AS (
    FROM states
    WINDOW earlier AS (PARTITION BY product_id ORDER BY requested_at NULLS FIRST, request_id)
    QUALIFY name IS DISTINCT FROM lag(name) OVER earlier OR price <> lag(price) OVER earlier
)
SELECT product_id, row_number() OVER in_time - 1 AS version, name AS product_name, price AS unit_price,
       requested_at AS valid_from, lead(requested_at) OVER in_time AS valid_to, request_id
FROM versions
WINDOW in_time AS (PARTITION BY product_id ORDER BY requested_at NULLS FIRST, request_id)
"""

LINE_PRICE_AUDIT = f"""
SELECT change_id, c.product_id, c.unit_price AS charged_price, coalesce(u.unit_price, p.unit_price) AS list_price,
       request_id, charged_price - list_price AS difference
FROM {DISTINCT_CHANGES} c JOIN products p USING (product_id)
LEFT JOIN {_UPDATES} u ON u.product_id = c.product_id AND u.unit_price IS NOT NULL AND requested_at <= changed_at
WHERE entity = 'LINE' AND op IN ('INSERT', 'UPDATE') AND c.unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY requested_at DESC, request_id DESC) = 1
"""
