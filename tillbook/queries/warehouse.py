"""Building, querying and exporting the warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.warehouse import apply_by_month
from tillbook.plans import warehouse
from tillbook.plans.model import Model
from tillbook.queries import marts, model
from tillbook.queries.inputs import ledger, read_table, stored
from tillbook.queries.vocabulary import round_money_sql
from tillbook.schemas import MART_SCHEMAS, TABLE_SCHEMAS, column_names, column_types
from tillbook.sources import exports, metrics
from tillbook.storage.scratch import scratch_folder

TABLE_STATEMENTS = {
    "raw_transactions": model.RAW_TRANSACTIONS_SQL,
    "dim_date": model.DIM_DATE_SQL,
    "dim_customer": model.DIM_CUSTOMER_SQL,
    "dim_product": model.DIM_PRODUCT_SQL,
    "dim_country": model.DIM_COUNTRY_SQL,
    "fact_transactions": model.UNNUMBERED_FACT_SQL,
    "kpi_summary": marts.KPI_SUMMARY_SQL,
    "monthly_performance": marts.MONTHLY_PERFORMANCE_SQL,
    "country_performance": marts.COUNTRY_PERFORMANCE_SQL,
    "product_performance": marts.PRODUCT_PERFORMANCE_SQL,
    "rfm_segments": marts.RFM_SEGMENTS_SQL,
    "cohort_retention": marts.COHORT_RETENTION_SQL,
    "data_quality": marts.DATA_QUALITY_SQL,
}


def export_marts_to_scratch(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Build the named marts from the ledger, export them to a scratch folder and return its path."""
    path = scratch_folder(spark)
    exports.export_marts(Model(ledger(spark, data_dir)).tables(names), path)
    return path


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return one summary row per stored table."""
    return warehouse.build_warehouse(
        ledger(spark, data_dir), scratch_folder(spark)
    ).inventory()


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, load feed lines and revisions by month, and report tables per load."""
    initial_warehouse = warehouse.build_warehouse(
        ledger(spark, data_dir), scratch_folder(spark)
    )
    updates = (
        read_table(spark, data_dir, name)
        for name in ("invoice_feed", "invoice_revisions")
    )
    return apply_by_month(initial_warehouse, *updates)


def _table_summary_sql(table: str) -> str:
    control_total = (
        f"sum({warehouse.CONTROL_COLUMNS.get(table, 'NULL')}::DECIMAL(30,6))"
    )
    return f"""
SELECT '{table}' AS table_name, '{",".join(column_names(TABLE_SCHEMAS[table]))}' AS column_names,
    count(*) AS row_count, {round_money_sql(control_total)} AS control_total
FROM ({TABLE_STATEMENTS[table]})"""


BUILD_WAREHOUSE_SQL = " UNION ALL ".join(map(_table_summary_sql, TABLE_SCHEMAS))

_STAR_TABLES = (
    "fact_transactions",
    "dim_date",
    "dim_country",
    "dim_product",
    "dim_customer",
)

# An analytical query that runs on both Spark and DuckDB. Only the product dimension is joined at
# line grain; the other dimensions are joined after aggregating lines to orders.
QUARTERLY_SALES = """
WITH orders AS (
    SELECT f.date_key, f.country_key, p.product_type, f.invoice_id, f.customer_id,
        sum(try_cast(f.sales_revenue AS DECIMAL(38,6))) AS amount
    FROM fact_transactions f JOIN dim_product p ON p.product_id = f.product_id
    WHERE f.is_sale
    GROUP BY ALL
)
SELECT d.year, d.quarter, d.is_weekend, c.market_type, o.product_type,
    CAST(round(sum(o.amount), 2) AS DOUBLE) AS revenue,
    count(DISTINCT o.invoice_id) AS orders,
    count(DISTINCT o.customer_id) AS customers,
    count(DISTINCT CASE
        WHEN year(b.first_seen_date) = d.year AND quarter(b.first_seen_date) = d.quarter
        THEN o.customer_id
    END) AS new_customers
FROM orders o
JOIN dim_date d ON d.date_key = o.date_key
JOIN dim_country c ON c.country_key = o.country_key
LEFT JOIN dim_customer b ON b.customer_id = o.customer_id
GROUP BY ALL"""


def query_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored star schema with SQL for quarterly sales across all four dimensions."""
    return stored(spark, data_dir, *_STAR_TABLES).sql(QUARTERLY_SALES)


QUERY_WAREHOUSE_SQL = f"""
WITH {", ".join(f"{table} AS ({TABLE_STATEMENTS[table]})" for table in _STAR_TABLES)}
SELECT * FROM ({QUARTERLY_SALES})"""


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all seven marts as CSV, then read them back and profile them."""
    path = export_marts_to_scratch(spark, data_dir, MART_SCHEMAS)
    return exports.describe_marts(exports.read_marts(spark, path, MART_SCHEMAS))


def _mart_profile_sql(mart: str) -> str:
    dtypes = column_types(MART_SCHEMAS[mart])
    string_columns = ", ".join(
        column for column, dtype in dtypes.items() if dtype == "string"
    )
    null_count_expr = " + ".join(f"count(*) - count({column})" for column in dtypes)
    return f"""
SELECT '{mart}' AS mart, '{",".join(dtypes)}' AS header, count(*) AS row_count,
    {null_count_expr} AS null_cells,
    coalesce(sum(len(list_filter(texts, lambda text: text = ''))), 0)::BIGINT AS empty_text_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length
FROM (SELECT *, [{string_columns}]::VARCHAR[] AS texts FROM ({TABLE_STATEMENTS[mart]}))"""


EXPORT_MARTS_SQL = " UNION ALL ".join(map(_mart_profile_sql, MART_SCHEMAS))


def read_exported_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the product mart through CSV, including descriptions with special characters."""
    name = "product_performance"
    return exports.read_mart(
        spark, export_marts_to_scratch(spark, data_dir, [name]), name
    )


READ_EXPORTED_MART_SQL = marts.PRODUCT_PERFORMANCE_SQL


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cohort mart through CSV, including its date and rate columns."""
    name = "cohort_retention"
    return exports.read_mart(
        spark, export_marts_to_scratch(spark, data_dir, [name]), name
    )


READ_MART_SQL = marts.COHORT_RETENTION_SQL


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPIs and data quality counts to a JSON document and read them back."""
    ledger_model = Model(ledger(spark, data_dir))
    path = scratch_folder(spark)
    metrics.write_metrics(
        ledger_model.table("kpi_summary"), ledger_model.table("data_quality"), path
    )
    return metrics.read_metrics(spark, path)


METRICS_DOCUMENT_SQL = f"""
SELECT * FROM ({marts.KPI_SUMMARY_SQL}) POSITIONAL JOIN ({marts.CHECK_COLUMNS_SQL})"""
