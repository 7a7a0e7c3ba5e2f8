"""DuckDB SQL reference queries for the ``quality`` jobs."""

from stockwright.plans.common_sql import DISTINCT_CHANGES, DISTINCT_REQUESTS

VALIDATE_EMAILS = r"""
SELECT *, regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') AS valid
FROM (
    SELECT 'customers' AS table_name, customer_id AS record_id, email FROM customers
    UNION ALL SELECT 'suppliers', supplier_id, email FROM suppliers
    UNION ALL SELECT 'employees', employee_id, email FROM employees
)
"""

VALIDATE_NATIONAL_IDS = """
SELECT employee_id, national_id,
       CASE WHEN regexp_full_match(national_id, '[0-9]{11}')
                THEN (10 - weighted % 10) % 10 = ascii(national_id[11]) - 48
            WHEN national_id <> '' THEN false END AS valid
FROM (
    SELECT *, list_sum([(ascii(national_id[i]) - 48) * [1, 3, 7, 9][(i - 1) % 4 + 1] FOR i IN range(1, 11)]) AS weighted
    FROM employees
)
"""

CHECK_COLUMNS = f"""
WITH writes AS (FROM {DISTINCT_CHANGES} WHERE op IN ('INSERT', 'UPDATE')),
faults AS (
    SELECT entity, change_id AS source_id, [
        if(product_id IS NULL, 'product_id:null', NULL),
        if(quantity IS NULL, 'quantity:null', NULL),
        if(unit_price IS NULL, 'unit_price:null', NULL)
    ] AS found
    FROM writes WHERE entity = 'LINE'
    UNION ALL
    SELECT entity, change_id, [
        if(length(ship_address) > 200, 'ship_address:length', NULL),
        if(length(ship_city) > 50, 'ship_city:length', NULL),
        if(length(ship_country) > 50, 'ship_country:length', NULL),
        if(length(status) > 20, 'status:length', NULL)
    ]
    FROM writes WHERE entity = 'ORDER'
    UNION ALL
    SELECT 'PRODUCT', request_id, [
        if(length(product_name) > 100, 'product_name:length', NULL),
        if(coalesce(product_name, '') = '', 'product_name:null', NULL),
        if(unit_price IS NULL, 'unit_price:null', NULL),
        if(abs(round(unit_price, 2)) >= 100000000, 'unit_price:precision', NULL)
    ]
    FROM {DISTINCT_REQUESTS} WHERE op = 'ADD'
)
SELECT entity, source_id, list_count(found) = 0 AS accepted,
       coalesce(list_aggregate(found, 'string_agg', ','), '') AS reasons
FROM faults
"""

CHECK_UNIQUE = f"""
WITH inserts AS (
    SELECT change_id, entity, order_id, product_id, first_value(change_id) OVER (
        PARTITION BY entity, order_id, if(entity = 'LINE', product_id, NULL) ORDER BY changed_at, change_id
    ) AS first_id
    FROM {DISTINCT_CHANGES} WHERE op = 'INSERT' AND entity IN ('ORDER', 'LINE')
)
SELECT change_id, entity,
       CASE WHEN entity = 'LINE' AND i.product_id IS NULL THEN 'NULL_KEY'
            WHEN if(entity = 'LINE', d.order_id, h.order_id) IS NOT NULL THEN 'IN_TABLE'
            WHEN first_id <> change_id THEN 'IN_BATCH'
            ELSE 'ACCEPTED' END AS outcome,
       if(outcome = 'IN_BATCH', first_id, NULL) AS winner_change_id
FROM inserts i
LEFT JOIN order_headers h ON h.order_id = i.order_id
LEFT JOIN order_details d ON d.order_id = i.order_id AND d.product_id = i.product_id
"""


def _orphan_rows_sql(
    table: str, key_columns: str, foreign_key: str, parent_keys_sql: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, concat_ws('/', {key_columns}) AS row_key,
               {foreign_key} AS missing_id
        FROM {table} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT {parent_keys_sql})
    """


CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    [
        _orphan_rows_sql(
            "products",
            "product_id",
            "category_id",
            "category_id FROM product_categories",
        ),
        _orphan_rows_sql(
            "products", "product_id", "supplier_id", "supplier_id FROM suppliers"
        ),
        _orphan_rows_sql(
            "employees", "employee_id", "manager_id", "employee_id FROM employees"
        ),
        _orphan_rows_sql(
            "order_headers", "order_id", "customer_id", "customer_id FROM customers"
        ),
        _orphan_rows_sql(
            "order_headers", "order_id", "employee_id", "employee_id FROM employees"
        ),
        _orphan_rows_sql(
            "order_details",
            "order_id, product_id",
            "order_id",
            "order_id FROM order_headers",
        ),
        _orphan_rows_sql(
            "order_details",
            "order_id, product_id",
            "product_id",
            "product_id FROM products",
        ),
        _orphan_rows_sql(
            "inventory",
            "warehouse_id, product_id",
            "warehouse_id",
            "warehouse_id FROM warehouses",
        ),
        _orphan_rows_sql(
            "inventory",
            "warehouse_id, product_id",
            "product_id",
            "product_id FROM products",
        ),
    ]
)


def _foreign_key_predicate(foreign_key: str, parent_table: str) -> str:
    return f"({foreign_key} IS NULL OR {foreign_key} IN (SELECT {foreign_key} FROM {parent_table}))"


def _row_counts_sql(table: str, accepted_table: str) -> str:
    return f"('{table}', (SELECT count(*) FROM {table}), (SELECT count(*) FROM {accepted_table}))"


STORE_INITIAL_LOAD = f"""
WITH RECURSIVE cut_off AS (
    SELECT employee_id FROM employees WHERE manager_id NOT IN (SELECT employee_id FROM employees)
    UNION
    SELECT e.employee_id FROM employees e JOIN cut_off c ON e.manager_id = c.employee_id
),
good_employees AS (FROM employees ANTI JOIN cut_off USING (employee_id)),
good_products AS (
    FROM products WHERE {_foreign_key_predicate("category_id", "product_categories")} AND {_foreign_key_predicate("supplier_id", "suppliers")}
),
good_orders AS (
    FROM order_headers WHERE {_foreign_key_predicate("customer_id", "customers")} AND {_foreign_key_predicate("employee_id", "good_employees")}
),
good_lines AS (
    FROM order_details WHERE {_foreign_key_predicate("order_id", "good_orders")} AND {_foreign_key_predicate("product_id", "good_products")}
),
good_stock AS (FROM inventory WHERE {_foreign_key_predicate("warehouse_id", "warehouses")} AND {_foreign_key_predicate("product_id", "good_products")})
SELECT *, rows_read - accepted AS rejected
FROM (
    VALUES {_row_counts_sql("product_categories", "product_categories")}, {_row_counts_sql("suppliers", "suppliers")},
           {_row_counts_sql("customers", "customers")}, {_row_counts_sql("warehouses", "warehouses")},
           {_row_counts_sql("employees", "good_employees")}, {_row_counts_sql("products", "good_products")},
           {_row_counts_sql("order_headers", "good_orders")}, {_row_counts_sql("order_details", "good_lines")},
           {_row_counts_sql("inventory", "good_stock")}
) counts(table_name, rows_read, accepted)
"""
