"""Sales trend queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import trends
from tillbook.queries.inputs import load_cleaned_lines, derive_table
from tillbook.queries.marts import (
    CUSTOMERS,
    MONTHLY_PERFORMANCE_SQL,
    ORDERS,
    REVENUE,
    UNITS,
)
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql, rounded_divide_sql


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth with order counts and average order value."""
    return trends.revenue_growth(derive_table(spark, data_dir, "monthly_performance"))


REVENUE_GROWTH_SQL = f"""
WITH months AS (SELECT *, revenue::DECIMAL(30,2) AS amount FROM ({MONTHLY_PERFORMANCE_SQL}))
SELECT m.month, m.revenue, m.orders, m.average_order_value,
    {rounded_divide_sql("m.amount - earlier.amount", "earlier.amount")} AS revenue_mom
FROM months m ASOF LEFT JOIN months earlier ON m.month > earlier.month"""


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four months by revenue."""
    return trends.peak_months(derive_table(spark, data_dir, "monthly_performance"))


PEAK_MONTHS_SQL = (
    f"SELECT * FROM ({MONTHLY_PERFORMANCE_SQL}) ORDER BY revenue DESC, month LIMIT 4"
)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per market, using complete months only."""
    return trends.like_for_like_growth(load_cleaned_lines(spark, data_dir))


LIKE_FOR_LIKE_GROWTH_SQL = f"""{LINE_CTES},
months AS (
    SELECT country, month, sum(amount) AS amount, {ORDERS}
    FROM sales WHERE country IS NOT NULL GROUP BY ALL
),
year_before AS (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM months)
SELECT country, month,
    {round_money_sql("coalesce(m.amount, 0)")} AS revenue, {round_money_sql("coalesce(b.amount, 0)")} AS prior_revenue,
    coalesce(m.orders, 0) AS orders, coalesce(b.orders, 0) AS prior_orders,
    {rounded_divide_sql("coalesce(m.amount, 0) - b.amount", "b.amount")} AS revenue_yoy
FROM months m FULL JOIN year_before b USING (country, month)
WHERE month - INTERVAL 1 YEAR >= (SELECT min(day) FROM sales)
    AND last_day(month) <= (SELECT max(day) FROM sales)"""


def rolling_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with trailing 28-day revenue and active customers."""
    return trends.rolling_daily_performance(load_cleaned_lines(spark, data_dir))


ROLLING_DAILY_PERFORMANCE_SQL = f"""{LINE_CTES},
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM sales
)
SELECT calendar_date,
    {round_money_sql("coalesce(sum(amount) FILTER (day = calendar_date), 0)")} AS revenue,
    count(DISTINCT invoice_id) FILTER (day = calendar_date) AS orders,
    {round_money_sql("coalesce(sum(amount), 0)")} AS revenue_28d,
    count(DISTINCT customer_id) AS active_customers_28d
FROM calendar LEFT JOIN sales ON day BETWEEN calendar_date - 27 AND calendar_date
GROUP BY calendar_date"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube by month, market and product type, with exact distinct counts."""
    return trends.sales_cube(load_cleaned_lines(spark, data_dir))


SALES_CUBE_SQL = f"""{LINE_CTES},
cells AS (
    SELECT *, strftime(day, '%Y-%m') AS period, coalesce(country, 'Unknown') AS market,
        CASE is_merchandise WHEN true THEN 'Merchandise' WHEN false THEN 'Service or adjustment'
            ELSE 'Unknown' END AS kind
    FROM sales
)
SELECT grouping(period, market, kind)::INT AS rollup_level, coalesce(period, 'All') AS year_month,
    coalesce(market, 'All') AS country, coalesce(kind, 'All') AS product_type,
    {REVENUE}, {UNITS}, {ORDERS}, {CUSTOMERS}
FROM cells GROUP BY CUBE (period, market, kind) HAVING count(*) > 0"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly merchandise revenue changes into volume, price and assortment effects."""
    return trends.revenue_bridge(load_cleaned_lines(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""{LINE_CTES},
sold AS (
    SELECT product_id, month, sum(amount) AS worth, sum(quantity) AS n FROM goods GROUP BY ALL
),
compared AS (
    SELECT month, new.worth AS new_worth, old.worth AS old_worth,
        (old.worth::DOUBLE * new.n / old.n)::DECIMAL(30,6) AS repriced
    FROM sold new
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM sold) old
    USING (product_id, month)
)
SELECT month,
    {round_money_sql("coalesce(sum(old_worth), 0)")} AS prior_revenue,
    {round_money_sql("coalesce(sum(repriced - old_worth), 0)")} AS volume_effect,
    {round_money_sql("coalesce(sum(new_worth - repriced), 0)")} AS price_effect,
    {round_money_sql("sum(if(old_worth IS NULL, new_worth, 0))")} AS introduced,
    {round_money_sql("sum(if(new_worth IS NULL, -old_worth, 0))")} AS dropped,
    {round_money_sql("coalesce(sum(new_worth), 0)")} AS revenue
FROM compared
WHERE month > (SELECT min(month) FROM goods) AND month <= (SELECT max(month) FROM goods)
GROUP BY month"""


def trading_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, lines and revenue by weekday and hour, including hourly peaks."""
    return trends.trading_hours_profile(load_cleaned_lines(spark, data_dir))


TRADING_HOURS_PROFILE_SQL = f"""{LINE_CTES},
slots AS (
    SELECT *, hour(invoice_date)::INT AS hour, count(*) OVER slot AS slot_lines,
        count(DISTINCT invoice_id) OVER slot AS slot_orders
    FROM sales WINDOW slot AS (PARTITION BY date_trunc('hour', invoice_date))
)
SELECT isodow(day)::INT AS weekday_number, hour, count(DISTINCT day) AS trading_days,
    count(DISTINCT (day, invoice_id)) AS orders, count(*) AS sale_lines, {REVENUE},
    max(slot_orders) AS peak_orders, max(slot_lines) AS peak_sale_lines
FROM slots GROUP BY 1, 2"""
