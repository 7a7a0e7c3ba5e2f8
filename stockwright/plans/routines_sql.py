"""DuckDB SQL equivalent of the overview query in ``routines``."""

from stockwright.plans.common_sql import round_money_sql
from stockwright.plans.quality_sql import VALIDATE_NATIONAL_IDS
from stockwright.plans.reports_sql import ranked_sales_sql
from stockwright.plans.summaries_sql import QUARTERLY_SUMMARY

SQL_REPORTS = f"""
SELECT 'analysis' AS report, category_name AS label, count(*) AS row_count, {round_money_sql("sum(total_revenue)")} AS amount
FROM ({ranked_sales_sql("2022-01-01", "2025-01-01")}) GROUP BY category_name
UNION ALL
SELECT 'chart', period_start::TEXT, 1, total_revenue
FROM ({QUARTERLY_SUMMARY}) WHERE period_start >= '2022-01-01' AND period_end <= '2025-01-01'
UNION ALL
SELECT 'national_id', CASE valid WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'unknown' END, count(*), NULL
FROM ({VALIDATE_NATIONAL_IDS}) GROUP BY valid
"""
