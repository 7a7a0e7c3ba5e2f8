"""DuckDB SQL equivalent of the only ``models`` job that has a closed-form solution."""

from stockwright.plans.common_sql import PRODUCT_NAMES

PRICE_ELASTICITY = f"""
WITH centred AS (
    SELECT category_id, product_id, count(DISTINCT unit_price) OVER product > 1 AS varied,
           ln(unit_price) - avg(ln(unit_price)) OVER product AS x, ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM order_details JOIN {PRODUCT_NAMES} USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND category_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category_id, count(*) AS line_count, count(DISTINCT product_id) FILTER (varied) AS varied_products,
       if(varied_products > 0, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY 1
"""
