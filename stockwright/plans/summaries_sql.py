"""DuckDB SQL equivalents of the jobs in ``summaries``."""

from stockwright.plans.common_sql import (
    round_money_sql,
    dated_lines_sql,
    explode_periods_sql,
    mean,
)

_TOTALS = f"""
    sum(quantity)::DECIMAL(25, 3) AS total_quantity,
    {round_money_sql("sum(amount)")} AS total_revenue,
    {mean("sum(amount)", "count(*)")} AS avg_order_value
"""


def _top_sellers_sql(
    name_column: str, partition_by: str = "period_type, period_start", places: int = 1
) -> str:
    return f"""(
        FROM (
            SELECT {partition_by}, {name_column}, sum(quantity)::DECIMAL(25, 3) AS sold,
                   row_number() OVER (PARTITION BY {partition_by} ORDER BY sum(quantity) DESC, {name_column})::INT AS place
            FROM lines WHERE {name_column} IS NOT NULL GROUP BY {partition_by}, {name_column}
        ) ranked
        WHERE ranked.place <= {places}
    )"""


def all_summaries_sql(
    orders_table: str = "order_headers", lines_table: str = "order_details"
) -> str:
    return f"""(
        WITH lines AS {explode_periods_sql(dated_lines_sql(orders_table, lines_table))}
        SELECT totals.*, product_name AS top_selling_product, category_name AS top_selling_category
        FROM (SELECT period_type, period_start, period_end, {_TOTALS} FROM lines GROUP BY 1, 2, 3) totals
        JOIN {_top_sellers_sql("product_name")} USING (period_type, period_start)
        JOIN {_top_sellers_sql("category_name")} USING (period_type, period_start)
    )"""


DAILY_SUMMARY = f"SELECT * FROM {all_summaries_sql()} WHERE period_type = 'DAILY'"
MONTHLY_SUMMARY = f"SELECT * FROM {all_summaries_sql()} WHERE period_type = 'MONTHLY'"
QUARTERLY_SUMMARY = (
    f"SELECT * FROM {all_summaries_sql()} WHERE period_type = 'QUARTERLY'"
)
YEARLY_SUMMARY = f"SELECT * FROM {all_summaries_sql()} WHERE period_type = 'YEARLY'"

BACKFILL_SUMMARIES = f"""
WITH summaries AS {all_summaries_sql()},
days AS (FROM summaries WHERE period_type = 'DAILY' AND period_start BETWEEN '2022-01-15' AND '2024-12-01')
FROM days
UNION ALL
FROM summaries s
WHERE period_type <> 'DAILY' AND EXISTS (
    FROM days d WHERE d.period_end <= '2024-12-01' AND d.period_start >= s.period_start AND d.period_end <= s.period_end
)
"""

ACTIVE_PERIODS = f"SELECT period_type, period_start FROM ({BACKFILL_SUMMARIES}) WHERE period_type <> 'DAILY'"

SALES_CHART_DATA = f"SELECT * FROM {all_summaries_sql()} WHERE period_start >= '2022-02-01' AND period_end <= '2024-12-31'"

CATEGORY_SUMMARIES = f"""
WITH lines AS (FROM {explode_periods_sql(dated_lines_sql())} WHERE category_id IS NOT NULL)
SELECT totals.*, product_name AS top_selling_product
FROM (SELECT category_id, period_type, period_start, period_end, {_TOTALS} FROM lines GROUP BY 1, 2, 3, 4) totals
JOIN {_top_sellers_sql("product_name", "category_id, period_type, period_start")} USING (category_id, period_type, period_start)
"""

PERIOD_TOTALS = f"""
SELECT period_type, period_start, period_end, count(*) AS line_count, {_TOTALS}
FROM {explode_periods_sql(dated_lines_sql())} GROUP BY 1, 2, 3
"""

TOP_SELLERS_BY_PERIOD = f"""
WITH lines AS {explode_periods_sql(dated_lines_sql())}
SELECT period_type, period_start, 'product' AS kind, place, product_name AS seller_name, sold AS total_quantity
FROM {_top_sellers_sql("product_name", places=10)}
UNION ALL
SELECT period_type, period_start, 'category', place, category_name, sold FROM {_top_sellers_sql("category_name", places=10)}
"""
