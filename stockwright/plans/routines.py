"""Expose the tables as temporary views and three routines as Spark SQL functions.

After ``register``, a session can run::

    SELECT * FROM sales_analysis(TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-02-01')
    SELECT * FROM sales_chart_data('MONTHLY', DATE '2024-01-01', DATE '2025-01-01')
    SELECT valid_national_id(national_id) FROM employees
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import EARLIEST, LATEST, DateTimeLike, as_datetime
from stockwright.functions.text import national_id_check_sql
from stockwright.operators.analysis import (
    CHRONOLOGICAL_ORDER,
    aggregate_sales_by_timestamp,
)
from stockwright.operators.ordering import lead_value, lag_value, with_window_measures
from stockwright.plans.common import SALES_TABLES, read_dated_lines, read_product_names
from stockwright.plans.summaries import ensure_summaries
from stockwright.schema import (
    BUSINESS_TABLES,
    DELETED_RECORDS_ARCHIVE,
    EXACT_TOTAL_TYPE,
    TIMESTAMP_TYPE,
    OPERATION_LOGS,
    QUANTITY_TOTAL_TYPE,
    SALES_SUMMARIES,
    TEXT_TYPE,
    Table,
    make_fields,
)
from stockwright.sources.store import Store
from stockwright.staging import staged

_ADJACENT_SALE_TYPE = (
    f"struct<order_date: {TIMESTAMP_TYPE}, total_revenue: {EXACT_TOTAL_TYPE}>"
)

# Sales analysis rows with precomputed lag and lead values. Rows are written in chronological order, so a time
# range filter skips files using their statistics. Only the range's first lag and last lead need to be nulled.
SALES_BY_INSTANT = Table(
    "sales_by_instant",
    make_fields(
        order_date=TIMESTAMP_TYPE,
        product_name=TEXT_TYPE,
        category_name=TEXT_TYPE,
        total_quantity=QUANTITY_TOTAL_TYPE,
        total_revenue=EXACT_TOTAL_TYPE,
        avg_price="decimal(14,6)",
        before=_ADJACENT_SALE_TYPE,
        after=_ADJACENT_SALE_TYPE,
    ),
    key=tuple(CHRONOLOGICAL_ORDER),
)

_SOURCE_VERSION_KEY = "sales_by_instant/written_for"

# Avoid ranking all rows in a single task: distinct revenues are bucketed into bands about 0.1% wide,
# so the unpartitioned window only processes one row per band.
_SALES_ANALYSIS_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION sales_analysis(range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ)
RETURNS TABLE
RETURN
WITH sold AS (
    SELECT * FROM sales_by_instant WHERE order_date >= range_start AND order_date <= range_end
),
revenues AS (
    SELECT total_revenue, count(*) AS ties, floor(asinh(total_revenue) * 1000) AS band
    FROM sold
    GROUP BY total_revenue
),
bands AS (
    SELECT band, sum(sum(ties)) OVER (ORDER BY band DESC) - sum(ties) AS above
    FROM revenues
    GROUP BY band
),
ranks AS (
    SELECT total_revenue,
           above + sum(ties) OVER (PARTITION BY band ORDER BY total_revenue DESC) - ties + 1 AS revenue_rank
    FROM revenues JOIN bands USING (band)
)
SELECT product_name, category_name, total_quantity, total_revenue, avg_price, revenue_rank,
       if(before.order_date >= range_start, before.total_revenue, NULL) AS prev_period_revenue,
       if(after.order_date <= range_end, after.total_revenue, NULL) AS next_period_revenue
FROM sold LEFT JOIN ranks USING (total_revenue)
ORDER BY total_revenue DESC, product_name
"""

_SALES_CHART_DATA_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION sales_chart_data(
    grain STRING, range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ, category BIGINT DEFAULT NULL
)
RETURNS TABLE
RETURN
SELECT period_type, period_start, period_end, total_quantity, total_revenue, avg_order_value,
       top_selling_product, top_selling_category
FROM sales_summaries
WHERE period_type = grain AND category_id <=> category AND product_id IS NULL
  AND period_start >= range_start AND period_end <= range_end
ORDER BY period_start
"""

_VALID_NATIONAL_ID_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION valid_national_id(digits STRING)
RETURNS BOOLEAN
RETURN {national_id_check_sql("digits")}
"""

_OVERVIEW_QUERY = """
SELECT 'analysis' AS report, category_name AS label, count(*) AS row_count,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS amount
FROM sales_analysis(CAST(:start AS TIMESTAMP_NTZ), CAST(:end AS TIMESTAMP_NTZ))
GROUP BY category_name
UNION ALL
SELECT 'chart', string(period_start), 1, total_revenue
FROM sales_chart_data('QUARTERLY', CAST(:start AS TIMESTAMP_NTZ), CAST(:end AS TIMESTAMP_NTZ))
UNION ALL
SELECT 'national_id', CASE WHEN valid THEN 'valid' WHEN NOT valid THEN 'invalid' ELSE 'unknown' END, count(*), NULL
FROM (SELECT valid_national_id(national_id) AS valid FROM employees)
GROUP BY valid
"""


def register(store: Store) -> None:
    """Register the current snapshot of the store's tables as temporary views, and create the three SQL functions.

    Stale derived tables are rebuilt first, so the functions never have to join orders and lines at query time.
    """
    _ensure_sales_by_instant(store)
    ensure_summaries(store)
    derived_tables = (
        SALES_SUMMARIES,
        SALES_BY_INSTANT,
        OPERATION_LOGS,
        DELETED_RECORDS_ARCHIVE,
    )
    for table in (*BUSINESS_TABLES.values(), *derived_tables):
        store.read(table).createOrReplaceTempView(table.name)
    for ddl in (_SALES_ANALYSIS_DDL, _SALES_CHART_DATA_DDL, _VALID_NATIONAL_ID_DDL):
        store.spark.sql(ddl)


def sql_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: DateTimeLike = EARLIEST,
    end: DateTimeLike = LATEST,
    query: str | None = None,
) -> DataFrame:
    """Run a SQL query against the registered views and functions; by default, an overview using all three functions.

    The query may use the parameters ``:start`` and ``:end``.
    """
    register(Store(spark, data_dir, store_dir))
    return spark.sql(
        query or _OVERVIEW_QUERY,
        args={"start": str(as_datetime(start)), "end": str(as_datetime(end))},
    )


def _ensure_sales_by_instant(store: Store) -> None:
    source_version = store.state_of(*SALES_TABLES)
    if store.mark(_SOURCE_VERSION_KEY) != source_version:
        sales_df = staged(
            aggregate_sales_by_timestamp(
                read_dated_lines(store), read_product_names(store)
            )
        )
        sale_struct = F.struct("order_date", "total_revenue")
        with store.step():
            store.replace(
                SALES_BY_INSTANT,
                with_window_measures(
                    sales_df,
                    [],
                    CHRONOLOGICAL_ORDER,
                    before=lag_value(sale_struct),
                    after=lead_value(sale_struct),
                ),
            )
            store.set_mark(_SOURCE_VERSION_KEY, source_version)
