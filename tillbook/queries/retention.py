"""Queries for retention and customer lifecycle analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import retention
from tillbook.queries.inputs import load_cleaned_lines, derive_table
from tillbook.queries.marts import COHORT_RETENTION_SQL
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql, rounded_divide_sql


def _pivot_rates_sql(horizon: int) -> str:
    column_template = (
        "any_value(retention_rate) FILTER (cohort_index = {0}) AS month_{0}"
    )
    return ", ".join(map(column_template.format, range(horizon + 1)))


def early_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention rates through month 6."""
    return retention.early_retention(derive_table(spark, data_dir, "cohort_retention"))


EARLY_RETENTION_SQL = f"""
SELECT * EXCLUDE (order_month) FROM ({COHORT_RETENTION_SQL}) WHERE cohort_index <= 6"""


def weighted_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall retention rates through month 6, weighted by cohort size."""
    return retention.weighted_retention(
        derive_table(spark, data_dir, "cohort_retention")
    )


WEIGHTED_RETENTION_SQL = f"""
SELECT cohort_index, {rounded_divide_sql("sum(active_customers)", "sum(cohort_size)")} AS weighted_retention
FROM ({EARLY_RETENTION_SQL}) GROUP BY cohort_index"""


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention rates into a cohort-by-month matrix for the report."""
    return retention.retention_matrix(derive_table(spark, data_dir, "cohort_retention"))


RETENTION_MATRIX_SQL = f"""
SELECT cohort_month, {_pivot_rates_sql(12)} FROM ({COHORT_RETENTION_SQL}) GROUP BY cohort_month"""


def retention_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-month retention matrix with cohort labels for the dashboard heatmap."""
    return retention.retention_window(derive_table(spark, data_dir, "cohort_retention"))


RETENTION_WINDOW_SQL = f"""
WITH mart AS ({COHORT_RETENTION_SQL})
SELECT strftime(cohort_month, '%Y-%m') AS cohort,
    (SELECT least(12, max(cohort_index))::INT FROM mart) AS max_horizon, {_pivot_rates_sql(6)}
FROM mart GROUP BY cohort_month"""


def customer_lifecycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return retention.customer_lifecycle_by_month(load_cleaned_lines(spark, data_dir))


CUSTOMER_LIFECYCLE_BY_MONTH_SQL = f"""{LINE_CTES},
known AS (SELECT * FROM sales WHERE customer_id IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS shown
    FROM known
),
states AS (
    SELECT shown, bool_or(month = shown) AS buys, min(month) = shown AS is_new,
        bool_or(month = shown - INTERVAL 1 MONTH) AS just_bought,
        sum(if(month = shown, amount, 0)) AS worth
    FROM calendar JOIN known ON month <= shown GROUP BY shown, customer_id
)
SELECT shown AS month, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (buys AND just_bought) AS retained_customers,
    count(*) FILTER (buys AND NOT just_bought AND NOT is_new) AS reactivated_customers,
    count(*) FILTER (just_bought AND NOT buys) AS lapsed_customers,
    {round_money_sql("sum(if(is_new, worth, 0))")} AS new_revenue,
    {round_money_sql("sum(if(is_new, 0, worth))")} AS returning_revenue
FROM states GROUP BY shown"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue net of returns per acquired customer, by cohort and cohort age."""
    return retention.cohort_lifetime_value(load_cleaned_lines(spark, data_dir))


COHORT_LIFETIME_VALUE_SQL = f"""{LINE_CTES},
members AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id),
counted AS (
    SELECT * FROM fact JOIN members USING (customer_id)
    WHERE (is_sale OR is_return) AND month >= cohort_month
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS shown
    FROM counted
)
SELECT cohort_month, datediff('month', cohort_month, shown) AS cohort_index,
    count(DISTINCT customer_id) AS cohort_size,
    {round_money_sql("sum(if(month = shown, amount, 0))")} AS revenue,
    {round_money_sql("sum(if(month = shown, refund, 0))")} AS return_value,
    {rounded_divide_sql("sum(amount - coalesce(refund, 0))", "cohort_size", 2)} AS cumulative_net_per_customer
FROM calendar JOIN counted ON month <= shown GROUP BY cohort_month, shown"""


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase rate by days since first purchase (Kaplan-Meier)."""
    return retention.second_purchase_curve(load_cleaned_lines(spark, data_dir))


SECOND_PURCHASE_CURVE_SQL = f"""{LINE_CTES},
buyers AS (
    SELECT list_sort(list(DISTINCT day)) AS bought, len(bought) > 1 AS came_back,
        coalesce(bought[2], (SELECT max(day) FROM fact)) - bought[1] AS waited
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
steps AS (
    SELECT days, count(*) AS still_waiting,
        count(*) FILTER (came_back AND waited = days) AS repurchased
    FROM (SELECT DISTINCT waited AS days FROM buyers WHERE came_back) JOIN buyers ON waited >= days
    GROUP BY days
)
SELECT *, 1 - product(1 - repurchased / still_waiting) OVER (ORDER BY days) AS share_repurchased
FROM steps"""


def overdue_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular customers inactive for more than twice their median purchase interval."""
    return retention.overdue_buyers(load_cleaned_lines(spark, data_dir))


OVERDUE_BUYERS_SQL = f"""{LINE_CTES},
buyers AS (
    SELECT customer_id, {round_money_sql("sum(amount)")} AS monetary_value,
        list_sort(list(DISTINCT day)) AS bought,
        (SELECT max(day) + 1 FROM fact) - max(day) AS recency_days
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, monetary_value, len(bought) AS purchase_days,
    list_median([(bought[n + 1] - bought[n])::DOUBLE FOR n IN range(1, len(bought))])
        AS median_gap_days,
    bought[-1] AS last_sale_date, recency_days
FROM buyers WHERE purchase_days >= 4 AND recency_days > 2 * median_gap_days"""
