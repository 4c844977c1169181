"""Incremental refresh queries. Each must match the full rebuild in its reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses.audits import restated_months
from tillbook.incremental.base import IncrementalRefresh
from tillbook.incremental.dimensions import CustomerUpsert, ProductUpsert
from tillbook.incremental.marts import CohortRefresh, MonthlyRefresh
from tillbook.incremental.revisions import RevisedLedger
from tillbook.marts.sales import monthly_performance
from tillbook.model.cleaning import clean_lines
from tillbook.queries import marts, model
from tillbook.queries.inputs import ledger, read_table
from tillbook.queries.vocabulary import (
    LEDGER_AND_MESSAGES,
    LEDGER_COLUMNS,
    rounded_divide_sql,
    build_line_ctes,
)
from tillbook.storage.scratch import scratch_folder

_WITH_ALL_LINES = build_line_ctes(LEDGER_AND_MESSAGES)


def _replay_feed(
    refresh: IncrementalRefresh, spark: SparkSession, data_dir: str
) -> DataFrame:
    refresh.open(ledger(spark, data_dir))
    refresh.apply_by_month(read_table(spark, data_dir, "invoice_feed"))
    return refresh.result()


def _change_kind_sql(key_column: str, *tracked_columns: str) -> str:
    new, old = (
        ", ".join(f"{alias}.{column}" for column in tracked_columns)
        for alias in ("new", "old")
    )
    return f"""CASE WHEN old.{key_column} IS NULL THEN 'inserted'
    WHEN ({new}) IS DISTINCT FROM ({old}) THEN 'updated' ELSE 'unchanged' END AS change_kind"""


def incremental_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from the ledger, then apply the feed in monthly batches."""
    return _replay_feed(MonthlyRefresh(spark, scratch_folder(spark)), spark, data_dir)


INCREMENTAL_MONTHLY_REFRESH_SQL = f"""
SELECT new.*, old.revenue AS previous_revenue
FROM ({_WITH_ALL_LINES} {marts.MONTHLY_PERFORMANCE_SELECT}) new
LEFT JOIN ({marts.MONTHLY_PERFORMANCE_SQL}) old USING (month)"""


def incremental_cohort_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cohort retention from the ledger, then apply the feed in monthly batches."""
    return _replay_feed(CohortRefresh(spark, scratch_folder(spark)), spark, data_dir)


INCREMENTAL_COHORT_REFRESH_SQL = f"""
SELECT new.*, old.active_customers AS previous_active_customers
FROM ({_WITH_ALL_LINES} {marts.COHORT_RETENTION_SELECT}) new
LEFT JOIN ({marts.COHORT_RETENTION_SQL}) old USING (cohort_month, order_month)"""


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the ledger, then upsert the feed in monthly batches."""
    return _replay_feed(CustomerUpsert(spark, scratch_folder(spark)), spark, data_dir)


UPSERT_DIM_CUSTOMER_SQL = f"""
SELECT new.*, {_change_kind_sql("customer_id", "first_seen_date", "last_seen_date", "primary_country")}
FROM ({_WITH_ALL_LINES} {model.DIM_CUSTOMER_SELECT}) new
LEFT JOIN ({model.DIM_CUSTOMER_SQL}) old USING (customer_id)"""


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the ledger, then upsert the feed in monthly batches."""
    return _replay_feed(ProductUpsert(spark, scratch_folder(spark)), spark, data_dir)


UPSERT_DIM_PRODUCT_SQL = f"""
SELECT new.*,
    {_change_kind_sql("product_id", "product_description", "median_unit_price::DECIMAL(30,6)")}
FROM ({_WITH_ALL_LINES} {model.DIM_PRODUCT_SELECT}) new
LEFT JOIN ({model.DIM_PRODUCT_SQL}) old USING (product_id)"""


def merge_invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge restated and voided invoices into the stored ledger and return the result."""
    revised_ledger = RevisedLedger(spark, scratch_folder(spark))
    revised_ledger.open(ledger(spark, data_dir))
    revised_ledger.apply(read_table(spark, data_dir, "invoice_revisions"))
    return revised_ledger.result()


MERGE_INVOICE_REVISIONS_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (invoice_no) * FROM invoice_revisions
    WHERE invoice_no IS NOT NULL AND revision_kind IN ('replace', 'void')
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT {LEDGER_COLUMNS}, NULL::BIGINT AS revision_id
FROM invoice_lines ANTI JOIN latest USING (invoice_no)
UNION ALL
SELECT invoice_no, line.stock_code, line.description, line.quantity, invoice_date, line.unit_price,
    customer_id, country, revision_id
FROM (SELECT *, unnest(new_lines) AS line FROM latest WHERE revision_kind = 'replace')
WHERE line IS NOT NULL"""


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue and orders before and after invoice restatements and voids."""
    ledgers = (ledger(spark, data_dir), merge_invoice_revisions(spark, data_dir))
    return restated_months(
        *(monthly_performance(clean_lines(lines)) for lines in ledgers)
    )


_WITH_REVISED_LINES = build_line_ctes(f"({MERGE_INVOICE_REVISIONS_SQL})")
REVISION_IMPACT_SQL = f"""
WITH compared AS (
    SELECT month, coalesce(old.revenue, 0) AS previous_revenue,
        coalesce(old.orders, 0) AS previous_orders, coalesce(new.revenue, 0) AS revenue,
        coalesce(new.orders, 0) AS orders, coalesce(old.revenue, 0)::DECIMAL(30,2) AS base,
        coalesce(new.revenue, 0)::DECIMAL(30,2) - base AS change
    FROM ({_WITH_REVISED_LINES} {marts.MONTHLY_PERFORMANCE_SELECT}) new
    FULL JOIN ({marts.MONTHLY_PERFORMANCE_SQL}) old USING (month)
)
SELECT * EXCLUDE (base, change), change::DOUBLE AS revenue_change,
    {rounded_divide_sql("change", "base")} AS change_rate
FROM compared"""
