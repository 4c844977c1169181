"""Market performance and profitability queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import markets, pricing
from tillbook.queries.inputs import load_cleaned_lines, derive_table, read_table
from tillbook.queries.marts import COUNTRY_PERFORMANCE_SQL, REVENUE, UNITS
from tillbook.queries.vocabulary import LINE_CTES, rounded_divide_sql


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 markets by revenue, including the domestic market."""
    return markets.top_markets(derive_table(spark, data_dir, "country_performance"))


TOP_MARKETS_SQL = f"""
SELECT * FROM ({COUNTRY_PERFORMANCE_SQL}) ORDER BY revenue DESC, country LIMIT 16"""


def top_international_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 markets by revenue, excluding the domestic market."""
    return markets.top_international_markets(
        derive_table(spark, data_dir, "country_performance")
    )


TOP_INTERNATIONAL_MARKETS_SQL = f"""
SELECT * EXCLUDE (market_type) FROM ({COUNTRY_PERFORMANCE_SQL})
WHERE country <> 'United Kingdom' ORDER BY revenue DESC, country LIMIT 10"""


def market_order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value, products per order and postage and fee revenue share by market."""
    return markets.market_order_economics(load_cleaned_lines(spark, data_dir))


MARKET_ORDER_ECONOMICS_SQL = f"""{LINE_CTES},
baskets AS (
    SELECT country, sum(amount) AS worth, sum(if(NOT is_merchandise, amount, 0)) AS services,
        count(DISTINCT product_id) FILTER (is_merchandise) AS products
    FROM sales WHERE country IS NOT NULL GROUP BY country, invoice_id
)
SELECT country, count(*) AS orders,
    quantile_cont(worth::DOUBLE, 0.5) AS median_order_value,
    quantile_cont(worth::DOUBLE, 0.9) AS p90_order_value,
    avg(products) AS products_per_order,
    sum(services)::DOUBLE / nullif(sum(worth), 0) AS service_revenue_share
FROM baskets GROUP BY country"""


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 merchandise products by revenue in each market."""
    return markets.top_products_per_market(load_cleaned_lines(spark, data_dir))


TOP_PRODUCTS_PER_MARKET_SQL = f"""{LINE_CTES}
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product_id))::INT AS position,
    product_id, revenue, units_sold,
    {rounded_divide_sql("worth", "sum(worth) OVER (PARTITION BY country)")} AS market_share
FROM (
    SELECT country, product_id, sum(amount) AS worth, {REVENUE}, {UNITS}
    FROM goods WHERE country IS NOT NULL GROUP BY country, product_id
)
QUALIFY position <= 5"""


def market_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's margin after product and shipping costs."""
    cost_tables = (
        read_table(spark, data_dir, name)
        for name in ("product_costs", "shipping_costs")
    )
    return pricing.market_profitability(
        load_cleaned_lines(spark, data_dir), *cost_tables
    )


MARKET_PROFITABILITY_SQL = f"""{LINE_CTES},
costs AS (
    SELECT stock_code, valid_from, arg_max(unit_cost, cost_id) AS unit_cost FROM product_costs
    WHERE isfinite(unit_cost) AND unit_cost >= 0 AND valid_from IS NOT NULL GROUP BY ALL
),
bills AS (
    SELECT invoice_no AS invoice_id, fsum(amount) AS billed
    FROM (SELECT DISTINCT * FROM shipping_costs) WHERE isfinite(amount) GROUP BY ALL
),
costed AS (
    SELECT country, invoice_id, amount, quantity * unit_cost AS goods_cost, billed,
        billed * amount / nullif(sum(amount) OVER (PARTITION BY invoice_id), 0) AS carriage
    FROM sales ASOF LEFT JOIN costs ON stock_code = product_id AND invoice_date >= valid_from
    LEFT JOIN bills USING (invoice_id)
)
SELECT country, market_type, revenue, orders, average_order_value,
    coalesce(fsum(goods_cost), 0) AS product_cost, coalesce(fsum(carriage), 0) AS shipping_cost,
    sum(amount) - product_cost - shipping_cost AS margin,
    margin / nullif(sum(amount), 0) AS margin_rate, margin / orders AS margin_per_order,
    sum(if(goods_cost IS NULL, amount, 0))::DOUBLE AS uncosted_revenue,
    count(DISTINCT invoice_id) FILTER (billed IS NULL) AS unbilled_orders
FROM costed JOIN ({COUNTRY_PERFORMANCE_SQL}) USING (country)
GROUP BY country, market_type, revenue, orders, average_order_value"""
