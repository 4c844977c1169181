"""Queries for the data marts and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.marts import cohorts, rfm
from tillbook.queries.inputs import load_cleaned_lines, derive_table
from tillbook.queries.model import MARKET_TYPE, DIM_PRODUCT_SELECT
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql, rounded_divide_sql

REVENUE = f"{round_money_sql('sum(amount)')} AS revenue"
ORDERS = "count(DISTINCT invoice_id) AS orders"
CUSTOMERS = "count(DISTINCT customer_id) AS customers"
UNITS = "sum(quantity)::BIGINT AS units_sold"
_ORDER_VALUE = f"{rounded_divide_sql('sum(amount)', 'count(DISTINCT invoice_id)', 2)} AS average_order_value"


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of executive KPIs, reporting sales and returns separately."""
    return derive_table(spark, data_dir, "kpi_summary")


_REFUNDS = "(SELECT sum(refund) FROM fact WHERE is_return)"
KPI_SUMMARY_SQL = f"""{LINE_CTES}
SELECT {REVENUE}, {ORDERS}, {CUSTOMERS}, {_ORDER_VALUE}, {UNITS}, {round_money_sql(_REFUNDS)} AS return_value,
    {rounded_divide_sql(_REFUNDS, "sum(amount)")} AS return_value_rate,
    min(day) AS start_date, max(day) AS end_date
FROM sales"""


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, active customers, units sold and average order value per month."""
    return derive_table(spark, data_dir, "monthly_performance")


MONTHLY_PERFORMANCE_SELECT = f"""
SELECT month, {REVENUE}, {ORDERS}, count(DISTINCT customer_id) AS active_customers, {UNITS},
    {_ORDER_VALUE}
FROM sales GROUP BY month"""
MONTHLY_PERFORMANCE_SQL = LINE_CTES + MONTHLY_PERFORMANCE_SELECT


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, customers, average order value and revenue share per country."""
    return derive_table(spark, data_dir, "country_performance")


_KNOWN_COUNTRY_REVENUE = "SELECT sum(amount) FROM sales WHERE country IS NOT NULL"
COUNTRY_PERFORMANCE_SQL = f"""{LINE_CTES}
SELECT country, {MARKET_TYPE} AS market_type, {REVENUE}, {ORDERS}, {CUSTOMERS}, {_ORDER_VALUE},
    {rounded_divide_sql("sum(amount)", _KNOWN_COUNTRY_REVENUE)} AS revenue_share
FROM sales WHERE country IS NOT NULL GROUP BY country"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue, orders and customers per merchandise product."""
    return derive_table(spark, data_dir, "product_performance")


PRODUCT_PERFORMANCE_SQL = f"""{LINE_CTES}
SELECT product_id, product_description, {UNITS}, {REVENUE}, {ORDERS}, {CUSTOMERS}
FROM goods JOIN ({DIM_PRODUCT_SELECT}) USING (product_id)
GROUP BY product_id, product_description HAVING sum(amount) > 0"""


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per identified customer."""
    return rfm.rfm_metrics(load_cleaned_lines(spark, data_dir))


RFM_MEASURES = f"""(SELECT max(day) + 1 FROM fact) - max(day) AS recency_days,
    count(DISTINCT invoice_id) AS frequency, {round_money_sql("sum(amount)")} AS monetary_value"""
RFM_METRICS_SQL = f"""{LINE_CTES}
SELECT customer_id, {RFM_MEASURES} FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, deterministic RFM quintile scores across all purchasing customers."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


RFM_SCORES_SQL = f"""
SELECT *,
    [5, 4, 3, 2, 1][ntile(5) OVER by_recency]::BIGINT AS r_score,
    ntile(5) OVER by_orders AS f_score,
    ntile(5) OVER by_spend AS m_score,
    printf('%d%d%d', r_score, f_score, m_score) AS rfm_score
FROM ({RFM_METRICS_SQL})
WINDOW by_recency AS (ORDER BY recency_days, customer_id),
    by_orders AS (ORDER BY frequency, customer_id),
    by_spend AS (ORDER BY monetary_value, customer_id)"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each RFM-scored customer to one of six marketing segments."""
    return derive_table(spark, data_dir, "rfm_segments")


SEGMENT = """if(
    f_score >= 3,
    if(r_score <= 2, 'At Risk', if(least(r_score, f_score, m_score) >= 4, 'Champions', 'Loyal')),
    if(r_score >= 4, 'Promising', if(r_score = 1, 'Hibernating', 'Needs Attention'))
)"""
RFM_SEGMENTS_SQL = f"SELECT *, {SEGMENT} AS segment FROM ({RFM_SCORES_SQL})"


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months with their cohort (first purchase) month."""
    return cohorts.customer_cohorts(load_cleaned_lines(spark, data_dir))


_CUSTOMER_COHORTS_SELECT = """
SELECT customer_id, unnest(list(DISTINCT month)) AS order_month, min(month) AS cohort_month
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
CUSTOMER_COHORTS_SQL = LINE_CTES + _CUSTOMER_COHORTS_SELECT


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for each acquisition cohort."""
    return derive_table(spark, data_dir, "cohort_retention")


COHORT_RETENTION_SELECT = f"""
SELECT cohort_month, order_month, datediff('month', cohort_month, order_month) AS cohort_index,
    first(count(*)) OVER (PARTITION BY cohort_month ORDER BY order_month) AS cohort_size,
    count(*) AS active_customers, {rounded_divide_sql("active_customers", "cohort_size")} AS retention_rate
FROM ({_CUSTOMER_COHORTS_SELECT}) GROUP BY cohort_month, order_month"""
COHORT_RETENTION_SQL = LINE_CTES + COHORT_RETENTION_SELECT


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for eight completeness and integrity checks."""
    return derive_table(spark, data_dir, "data_quality")


CHECK_COUNTS = """count(*) AS source_rows,
    count(*) - count(customer_id) AS missing_customer_rows,
    count(*) - count(description) AS missing_description_rows,
    count(*) FILTER (unit_price <= 0) AS zero_or_negative_price_rows,
    count(*) FILTER (is_cancelled) AS cancelled_invoice_rows,
    count(*) FILTER (is_fact) AS modeled_fact_rows,
    count(customer_id) FILTER (
        is_fact AND (customer_id IN (SELECT customer_id FROM invoice_lines)) IS NOT TRUE
    ) AS orphan_customer_keys,
    count(*) FILTER (
        is_fact AND (product_id IN (SELECT stock_code FROM invoice_lines)) IS NOT TRUE
    ) AS orphan_product_keys"""
CHECK_COLUMNS_SQL = (
    f"{LINE_CTES} SELECT COLUMNS(*)::DOUBLE FROM (SELECT {CHECK_COUNTS} FROM raw)"
)
DATA_QUALITY_SQL = f"""
SELECT * FROM ({CHECK_COLUMNS_SQL}) UNPIVOT (check_value FOR check_name IN (COLUMNS(*)))"""
