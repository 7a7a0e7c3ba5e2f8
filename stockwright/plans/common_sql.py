"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

# Cast to a wider decimal first; otherwise DuckDB limits the product to 18 digits of precision.
AMOUNT = "(quantity::DECIMAL(24, 3) * unit_price)"

PRODUCT_NAMES = """(
    SELECT product_id, product_name, c.category_id, category_name
    FROM products p LEFT JOIN product_categories c ON p.category_id = c.category_id
)"""

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM order_changes)"
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM product_requests)"


def round_money_sql(total: str) -> str:
    return f"round(coalesce({total}, 0), 2)::DECIMAL(18, 2)"


def mean(total: str, count: str, places: int = 2) -> str:
    """Return SQL for ``total / count``, rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_total = f"(abs({total}) * 10000000)::HUGEINT"
    divisor = f"(nullif({count}, 0)::HUGEINT * {10 ** (7 - places)})"
    rounded = f"sign({total}) * ((2 * {scaled_total} + {divisor}) // (2 * {divisor}))"
    return f"(({rounded})::DECIMAL(30, 0) * {10**-places:.{places}f})::DECIMAL(18, {places})"


def dated_lines_sql(orders: str = "order_headers", lines: str = "order_details") -> str:
    return f"""(
        SELECT o.order_id, order_date, customer_id, ship_country, status, product_id, quantity, unit_price, discount,
               {AMOUNT} AS amount, product_name, category_id, category_name
        FROM {lines} l JOIN {orders} o USING (order_id) LEFT JOIN {PRODUCT_NAMES} n USING (product_id)
        WHERE order_date IS NOT NULL
    )"""


def explode_periods_sql(relation: str) -> str:
    """Return SQL that expands each row into the day, month, quarter and year containing its ``order_date``."""
    return f"""(
        SELECT r.*, period_type, date_trunc(unit, order_date)::DATE AS period_start,
               (date_trunc(unit, order_date) + span)::DATE AS period_end
        FROM {relation} r, (
            VALUES ('DAILY', 'day', INTERVAL 1 DAY), ('MONTHLY', 'month', INTERVAL 1 MONTH),
                   ('QUARTERLY', 'quarter', INTERVAL 3 MONTH), ('YEARLY', 'year', INTERVAL 1 YEAR)
        ) grains(period_type, unit, span)
    )"""


def movements_sql(changes: str = DISTINCT_CHANGES) -> str:
    return f"""(
        SELECT * FROM {changes}
        WHERE entity = 'LINE' AND op IN ('INSERT', 'UPDATE') AND quantity IS NOT NULL AND unit_price IS NOT NULL
          AND product_id IN (SELECT product_id FROM products)
    )"""


def merged_orders_sql(changes: str = DISTINCT_CHANGES) -> str:
    columns = "customer_id, employee_id, order_date, required_date, shipped_date, ship_address, ship_city, ship_country"
    is_valid_change = "entity = 'ORDER' AND op IN ('INSERT', 'UPDATE', 'DELETE')"
    return _merge_sql(
        "order_headers",
        "order_id",
        f"{columns}, status",
        f"{changes} WHERE {is_valid_change}",
    )


def merged_lines_sql(changes: str = DISTINCT_CHANGES) -> str:
    is_complete_upsert = (
        "op IN ('INSERT', 'UPDATE') AND quantity IS NOT NULL AND unit_price IS NOT NULL"
    )
    is_valid_change = f"entity = 'LINE' AND product_id IS NOT NULL AND (op = 'DELETE' OR {is_complete_upsert})"
    columns = "unit_price, quantity, discount"
    return _merge_sql(
        "order_details",
        "order_id, product_id",
        columns,
        f"{changes} WHERE {is_valid_change}",
    )


def _merge_sql(table: str, merge_key: str, columns: str, changes: str) -> str:
    return f"""(
        WITH deciding AS (
            FROM {changes} QUALIFY row_number() OVER (PARTITION BY {merge_key} ORDER BY changed_at DESC, change_id DESC) = 1
        )
        SELECT {merge_key}, {columns}, change_id AS last_change_id FROM deciding WHERE op <> 'DELETE'
        UNION ALL
        SELECT {merge_key}, {columns}, NULL FROM {table} ANTI JOIN deciding USING ({merge_key})
    )"""
