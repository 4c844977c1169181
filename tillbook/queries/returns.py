"""Queries for return rates and matching returns to sales."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import returns
from tillbook.queries.inputs import load_cleaned_lines
from tillbook.queries.marts import REVENUE
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql, rounded_divide_sql

_REFUNDS = "coalesce(sum(refund), 0)"
RETURN_VALUE = f"{round_money_sql(_REFUNDS)} AS return_value"
_RETURN_RATE = f"{rounded_divide_sql(_REFUNDS, 'sum(amount)')} AS return_value_rate"


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's revenue is offset by cancellations and returns."""
    return returns.monthly_returns(load_cleaned_lines(spark, data_dir))


MONTHLY_RETURNS_SQL = f"""{LINE_CTES}
SELECT month, {REVENUE}, {RETURN_VALUE}, {round_money_sql(f"sum(amount) - {_REFUNDS}")} AS net_revenue,
    {_RETURN_RATE}, count(*) FILTER (is_return) AS return_lines,
    count(DISTINCT invoice_id) FILTER (is_cancelled) AS cancelled_invoices
FROM fact WHERE is_sale OR is_return GROUP BY month"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units returned, return value and return rate per merchandise product."""
    return returns.product_return_rates(load_cleaned_lines(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""{LINE_CTES}
SELECT product_id, sum(if(is_sale, quantity, 0))::BIGINT AS units_sold, {REVENUE},
    sum(if(quantity < 0, -quantity, 0))::BIGINT AS units_returned, {RETURN_VALUE},
    count(DISTINCT customer_id) FILTER (is_return) AS returning_customers, {_RETURN_RATE}
FROM fact WHERE is_merchandise AND (is_sale OR is_return) GROUP BY product_id"""


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return time."""
    return returns.match_returns_to_sales(load_cleaned_lines(spark, data_dir))


_RETURN_MATCHES_FROM_CLAUSE = """
FROM (SELECT *, row_number() OVER () AS return_no FROM fact WHERE is_return) r
LEFT JOIN sales s ON s.customer_id = r.customer_id AND s.product_id = r.product_id
    AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY return_no ORDER BY s.invoice_date DESC, s.invoice_id DESC, s.unit_price DESC
) = 1"""
MATCH_RETURNS_TO_SALES_SQL = f"""{LINE_CTES}
SELECT r.invoice_id AS return_invoice_id, r.customer_id, r.product_id,
    r.invoice_date AS returned_at, r.quantity::BIGINT AS quantity, s.invoice_id AS sale_invoice_id,
    s.invoice_date AS sold_at, s.unit_price AS sale_unit_price, r.day - s.day AS days_to_return
{_RETURN_MATCHES_FROM_CLAUSE}"""


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day, 30-day and overall return value rates by month of the original sale."""
    return returns.returns_by_sale_month(load_cleaned_lines(spark, data_dir))


def _return_rate_within_sql(days: int) -> str:
    refunds_sql = f"coalesce(sum(refund) FILTER (days <= {days}), 0)"
    return f"{rounded_divide_sql(refunds_sql, 'sum(amount)')} AS rate_within_{days}d"


RETURNS_BY_SALE_MONTH_SQL = f"""{LINE_CTES},
matches AS (SELECT s.month, r.day - s.day AS days, r.refund {_RETURN_MATCHES_FROM_CLAUSE})
SELECT month AS sale_month, {REVENUE}, count(days) AS return_lines, {RETURN_VALUE},
    {_return_rate_within_sql(7)}, {_return_rate_within_sql(30)}, {_RETURN_RATE}
FROM (SELECT month, amount FROM sales UNION ALL BY NAME FROM matches)
WHERE month IS NOT NULL GROUP BY month"""
