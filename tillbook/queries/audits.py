"""Reconciliation and data integrity audit queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import audits
from tillbook.plans.model import RAW, Model
from tillbook.queries import marts
from tillbook.queries.inputs import load_cleaned_lines, ledger
from tillbook.queries.model import DIM_PRODUCT_SELECT
from tillbook.queries.vocabulary import LINE_CTES


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's revenue against source sales and break down the difference."""
    model = Model(ledger(spark, data_dir))
    return audits.mart_reconciliation(
        model.table(RAW), model.tables(audits.REVENUE_COLUMNS)
    )


def _reconciliation_sql(
    mart: str, mart_sql: str, mart_filter: str, revenue_column: str = "revenue"
) -> str:
    is_excluded = f"(is_fact AND {mart_filter}) IS NOT TRUE"
    return f"""
    SELECT '{mart}' AS mart, coalesce(sum(amount), 0) AS in_source,
        count(*) FILTER ({is_excluded}) AS excluded_lines,
        coalesce(sum(amount) FILTER ({is_excluded}), 0) AS left_out,
        (SELECT count(*) FROM ({mart_sql})) AS mart_rows,
        (SELECT coalesce(sum({revenue_column}::DECIMAL(30,2)), 0) FROM ({mart_sql})) AS in_mart
    FROM raw WHERE is_sale"""


_RECONCILIATION_QUERIES = (
    _reconciliation_sql("kpi_summary", marts.KPI_SUMMARY_SQL, "true"),
    _reconciliation_sql("monthly_performance", marts.MONTHLY_PERFORMANCE_SQL, "true"),
    _reconciliation_sql(
        "country_performance", marts.COUNTRY_PERFORMANCE_SQL, "country IS NOT NULL"
    ),
    _reconciliation_sql(
        "product_performance", marts.PRODUCT_PERFORMANCE_SQL, "is_merchandise"
    ),
    _reconciliation_sql(
        "rfm_segments",
        marts.RFM_SEGMENTS_SQL,
        "customer_id IS NOT NULL",
        "monetary_value",
    ),
)
MART_RECONCILIATION_SQL = f"""{LINE_CTES}
SELECT mart, in_source::DOUBLE AS source_revenue, excluded_lines,
    left_out::DOUBLE AS excluded_revenue, mart_rows, in_mart::DOUBLE AS mart_revenue,
    (in_source - left_out - in_mart)::DOUBLE AS rounding_gap,
    200 * abs(in_source - left_out - in_mart) <= mart_rows AS reconciled
FROM ({" UNION ALL ".join(_RECONCILIATION_QUERIES)})"""


def invoice_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with duplicate or undated lines, or conflicting customer, country or date."""
    return audits.invoice_integrity_audit(load_cleaned_lines(spark, data_dir))


INVOICE_INTEGRITY_AUDIT_SQL = f"""{LINE_CTES}
SELECT invoice_id, count(*) AS line_count,
    count(*) - count(DISTINCT (
        product_id, description, quantity, invoice_date, unit_price, customer_id, country
    )) AS surplus_lines,
    count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries,
    count(DISTINCT day) AS days, count(*) - count(day) AS undated_lines
FROM raw WHERE invoice_id IS NOT NULL GROUP BY invoice_id
HAVING surplus_lines > 0 OR undated_lines > 0 OR customers > 1 OR countries > 1 OR days > 1"""


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose line items duplicate an earlier order from the same customer."""
    return audits.repeated_orders(load_cleaned_lines(spark, data_dir))


REPEATED_ORDERS_SQL = f"""{LINE_CTES},
orders AS (
    SELECT invoice_id, customer_id, count(*) AS sale_lines, {marts.REVENUE},
        list_sort(list((product_id, quantity, unit_price))) AS content, min(invoice_date) AS keyed
    FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT invoice_id, customer_id, sale_lines, revenue, keyed::DATE AS order_date,
    first(invoice_id) OVER alike AS original_invoice_id,
    keyed::DATE - first(keyed::DATE) OVER alike AS days_since_original
FROM orders
WINDOW alike AS (PARTITION BY customer_id, content ORDER BY keyed, invoice_id)
QUALIFY invoice_id <> original_invoice_id"""


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's median, e.g. due to a misplaced decimal point."""
    return audits.price_outlier_lines(load_cleaned_lines(spark, data_dir))


PRICE_OUTLIER_LINES_SQL = f"""{LINE_CTES}
SELECT invoice_id, product_id, invoice_date, customer_id, quantity::BIGINT AS quantity, unit_price,
    median_unit_price, unit_price / median_unit_price AS price_ratio
FROM goods JOIN ({DIM_PRODUCT_SELECT}) USING (product_id)
WHERE unit_price::DECIMAL(30,6) > 5 * median_unit_price::DECIMAL(30,7)
    OR 5 * unit_price::DECIMAL(30,6) < median_unit_price::DECIMAL(30,7)"""
