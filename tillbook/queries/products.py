"""Queries for product performance, demand and pricing."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import pricing, products
from tillbook.queries.inputs import load_cleaned_lines, derive_table
from tillbook.queries.marts import PRODUCT_PERFORMANCE_SQL, REVENUE
from tillbook.queries.model import DIM_PRODUCT_SELECT
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql, rounded_divide_sql


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchandise products by revenue."""
    return products.top_products(derive_table(spark, data_dir, "product_performance"))


TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_PERFORMANCE_SQL}) ORDER BY revenue DESC, product_id LIMIT 20"""


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products whose cumulative share of merchandise revenue is at most 80%."""
    return products.product_pareto(derive_table(spark, data_dir, "product_performance"))


PRODUCT_PARETO_SQL = f"""
SELECT * EXCLUDE (so_far, overall), so_far::DOUBLE / overall::DOUBLE AS cumulative_revenue_share
FROM (
    SELECT *, sum(revenue::DECIMAL(30,2)) OVER (ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue::DECIMAL(30,2)) OVER () AS overall
    FROM ({PRODUCT_PERFORMANCE_SQL})
)
WHERE overall > 0 AND 5 * so_far <= 4 * overall"""


def product_stock_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify merchandise by revenue (ABC) and demand variability (XYZ) for inventory planning."""
    return products.product_stock_classes(load_cleaned_lines(spark, data_dir))


PRODUCT_STOCK_CLASSES_SQL = f"""{LINE_CTES},
listed AS (
    SELECT product_id, unnest(
        generate_series(min(month), (SELECT max(month) FROM goods), INTERVAL 1 MONTH)
    )::DATE AS month
    FROM goods GROUP BY product_id
),
monthly AS (
    SELECT product_id, sum(amount) AS worth,
        month >= (SELECT min(day) FROM goods) AND last_day(month) <= (SELECT max(day) FROM goods)
            AS is_full,
        coalesce(sum(quantity), 0) AS units
    FROM listed LEFT JOIN goods USING (product_id, month) GROUP BY product_id, month
),
ranked AS (
    SELECT product_id, {round_money_sql("sum(worth)")} AS revenue, count(*) FILTER (is_full) AS months_listed,
        stddev_pop(units) FILTER (is_full) / nullif(avg(units) FILTER (is_full), 0) AS spread,
        sum(sum(worth)) OVER (ORDER BY sum(worth) DESC, product_id) - sum(worth) AS ahead,
        sum(sum(worth)) OVER () AS overall
    FROM monthly GROUP BY product_id
)
SELECT product_id, revenue,
    if(ahead < 0.8 * overall, 'A', if(ahead < 0.95 * overall, 'B', 'C')) AS value_class,
    months_listed, if(months_listed >= 3, round(spread, 4), NULL) AS demand_variation,
    ['X', 'Y', 'Z'][1 + (demand_variation > 0.5)::INT + (demand_variation > 1)::INT] AS demand_class
FROM ranked"""


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's peak three-month window in the past year and its share of units sold."""
    return products.product_seasonality(load_cleaned_lines(spark, data_dir))


PRODUCT_SEASONALITY_SQL = f"""{LINE_CTES},
months AS (
    SELECT product_id, month(day)::INT AS month_no, sum(quantity)::BIGINT AS units FROM goods
    WHERE datediff('month', month, (SELECT max(month) FROM goods)) BETWEEN 1 AND 12 GROUP BY ALL
),
seasons AS (
    SELECT product_id, sum(other.units)::BIGINT AS units_sold, count(*) AS selling_months,
        opening.month_no AS season_start,
        sum(other.units) FILTER ((other.month_no - opening.month_no + 12) % 12 < 3) AS in_season
    FROM months opening JOIN months other USING (product_id) GROUP BY ALL
)
SELECT * EXCLUDE (in_season), {rounded_divide_sql("in_season", "units_sold")} AS season_share FROM seasons
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY in_season DESC, season_start) = 1"""


def monthly_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly discount totals relative to each product's inferred list price."""
    return products.monthly_discounts(load_cleaned_lines(spark, data_dir))


MONTHLY_DISCOUNTS_SQL = f"""{LINE_CTES},
medians AS (
    SELECT product_id, median(unit_price) AS middle FROM goods GROUP BY 1 HAVING count(*) >= 3
),
commonest AS (
    SELECT product_id, month, unit_price AS usual FROM goods JOIN medians USING (product_id)
    WHERE unit_price / middle BETWEEN 0.5 AND 2 GROUP BY 1, 2, 3 HAVING count(*) >= 3
    QUALIFY row_number() OVER (PARTITION BY product_id, month ORDER BY -count(*), -unit_price) = 1
),
compared AS (
    SELECT *, coalesce(usual, middle) AS list_price, unit_price < list_price AS is_reduced,
        if(is_reduced, (quantity * list_price)::DECIMAL(30,6) - amount, 0) AS discount
    FROM goods LEFT JOIN medians USING (product_id) LEFT JOIN commonest USING (product_id, month)
)
SELECT month, {REVENUE}, count(*) AS sale_lines, count(*) FILTER (is_reduced) AS discounted_lines,
    {round_money_sql("sum(discount)")} AS discount_value,
    {rounded_divide_sql("sum(discount)", "sum(amount + discount)")} AS discount_rate
FROM compared GROUP BY month"""


def product_repeat_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate and median repurchase interval per merchandise product."""
    return products.product_repeat_demand(load_cleaned_lines(spark, data_dir))


PRODUCT_REPEAT_DEMAND_SQL = f"""{LINE_CTES},
purchases AS (
    SELECT product_id, customer_id, sum(amount) AS worth,
        day - lag(day) OVER (PARTITION BY product_id, customer_id ORDER BY day) AS gap
    FROM goods WHERE customer_id IS NOT NULL GROUP BY product_id, customer_id, day
)
SELECT product_id, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (gap > 0) AS repeat_buyers,
    {rounded_divide_sql("repeat_buyers", "buyers")} AS repeat_rate,
    {round_money_sql("sum(if(gap > 0, worth, 0))")} AS repeat_revenue,
    median(gap::DOUBLE) AS median_gap_days
FROM purchases GROUP BY product_id"""


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's description history with validity dates (SCD Type 2)."""
    return products.product_description_history(load_cleaned_lines(spark, data_dir))


PRODUCT_DESCRIPTION_HISTORY_SQL = f"""{LINE_CTES},
daily AS (
    SELECT product_id, day, description FROM raw
    WHERE product_id IS NOT NULL AND day IS NOT NULL AND description <> ''
    GROUP BY product_id, day, description
    QUALIFY row_number() OVER (
        PARTITION BY product_id, day ORDER BY count(*) DESC, description DESC
    ) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, description ORDER BY day) AS run
    FROM daily
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no,
    description AS product_description, min(day) AS valid_from,
    lead(min(day)) OVER in_time AS valid_to, count(*) AS observed_days
FROM runs GROUP BY product_id, description, run
WINDOW in_time AS (PARTITION BY product_id ORDER BY min(day))"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from weekly sales to identified customers."""
    return pricing.price_elasticity(load_cleaned_lines(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""{LINE_CTES},
usual AS (
    SELECT *, date_trunc('week', day)::DATE AS week
    FROM goods JOIN ({DIM_PRODUCT_SELECT}) USING (product_id)
    WHERE customer_id IS NOT NULL
        AND unit_price::DECIMAL(30,6) <= 5 * median_unit_price::DECIMAL(30,7)
        AND 5 * unit_price::DECIMAL(30,6) >= median_unit_price::DECIMAL(30,7)
),
observed AS (
    SELECT product_id, ln(sum(quantity)) AS y, ln(median(round(unit_price * 1e6))) AS x FROM usual
    WHERE week >= (SELECT min(day) FROM usual) AND week + 6 <= (SELECT max(day) FROM usual)
    GROUP BY product_id, week
),
fits AS (
    SELECT product_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS base, avg(x) AS centre
    FROM observed GROUP BY product_id HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT product_id, count(*) AS weeks, round(max(slope), 4) + 0 AS elasticity,
    round(sqrt(sum((y - base - slope * x) ** 2) / (weeks - 2) / sum((x - centre) ** 2)), 4)
        AS standard_error
FROM observed LEFT JOIN fits USING (product_id) GROUP BY product_id"""
