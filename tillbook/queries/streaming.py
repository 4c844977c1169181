"""Streaming jobs that process all available input, each with its equivalent batch SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model.star import product_labels
from tillbook.queries import marts
from tillbook.queries.inputs import load_cleaned_lines, derive_table, stored, table_path
from tillbook.queries.model import DIM_COUNTRY_SQL
from tillbook.queries.returns import RETURN_VALUE
from tillbook.queries.vocabulary import LEDGER_AND_MESSAGES, MESSAGES, build_line_ctes
from tillbook.schemas import FEED_SCHEMA, LANDED_FILES_SCHEMA
from tillbook.sources.streams import read_stream
from tillbook.storage.scratch import scratch_folder
from tillbook.streaming.buyers import LiveRfmMetrics, WinbackConversions
from tillbook.streaming.loading import FactLoad, LandedFilesLoad
from tillbook.streaming.quality import QualityChecks
from tillbook.streaming.returns import QuickReturns
from tillbook.streaming.sales import DailyMarketSales, TrendingProducts

_MESSAGE_CTES = build_line_ctes(MESSAGES)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "invoice_feed"), FEED_SCHEMA)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated feed lines to the fact table, using the ledger's country keys."""
    countries = derive_table(spark, data_dir, "dim_country")
    return FactLoad(spark, scratch_folder(spark), countries).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_FACT_LOAD_SQL = f"""{_MESSAGE_CTES}
SELECT message_id, invoice_id, strftime(day, '%Y%m%d')::INT AS date_key, invoice_date, customer_id,
    product_id, country, country_key, quantity, unit_price, line_value, sales_revenue, return_value,
    is_sale, is_return, is_cancelled
FROM fact LEFT JOIN ({DIM_COUNTRY_SQL}) USING (country)"""


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files, skipping duplicate deliveries, and return the file manifest."""
    files = read_stream(
        spark, table_path(data_dir, "invoice_files"), LANDED_FILES_SCHEMA
    )
    return LandedFilesLoad(spark, scratch_folder(spark)).catch_up(files)


def stream_daily_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's sales and returns by day and market."""
    return DailyMarketSales(spark, scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DAILY_MARKET_SALES_SQL = f"""{_MESSAGE_CTES}
SELECT day AS calendar_date, coalesce(country, 'Unknown') AS country, {marts.REVENUE},
    sum(if(is_sale, quantity, 0))::BIGINT AS units_sold,
    count(DISTINCT invoice_id) FILTER (is_sale) AS orders,
    count(DISTINCT customer_id) FILTER (is_sale) AS customers, {RETURN_VALUE}
FROM fact WHERE is_sale OR is_return GROUP BY 1, 2"""


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics per customer, initialized from the ledger and updated from the feed."""
    job = LiveRfmMetrics(
        spark, scratch_folder(spark), load_cleaned_lines(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_RFM_METRICS_SQL = f"""{build_line_ctes(LEDGER_AND_MESSAGES)}
SELECT customer_id, max(day) AS last_sale_date, {marts.RFM_MEASURES}
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's completeness, late arrivals and unknown keys by sent date."""
    customers = derive_table(spark, data_dir, "dim_customer")
    products = product_labels(load_cleaned_lines(spark, data_dir))
    job = QualityChecks(spark, scratch_folder(spark), customers, products)
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_QUALITY_CHECKS_SQL = f"""{_MESSAGE_CTES}
SELECT sent_at::DATE AS sent_date, {marts.CHECK_COUNTS},
    count(*) FILTER (sent_at > invoice_date + INTERVAL 24 HOUR) AS late_rows,
    sum(copies - 1)::BIGINT AS redelivered_rows
FROM raw
JOIN (SELECT message_id, count(*) AS copies FROM invoice_feed GROUP BY 1) USING (message_id)
GROUP BY 1"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feed's top ten merchandise products over a seven-day sliding window."""
    return TrendingProducts(spark, scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""{_MESSAGE_CTES},
windows AS (
    SELECT window_start, product_id, {marts.REVENUE}, {marts.UNITS}
    FROM (SELECT *, day - unnest(range(7))::INT AS window_start FROM goods) GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY -revenue, product_id))::INT AS position,
    product_id, revenue, units_sold
FROM windows QUALIFY position <= 10"""


def stream_quick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns in the feed made within a week of purchasing the same product."""
    return QuickReturns(spark, scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_QUICK_RETURNS_SQL = f"""{_MESSAGE_CTES}
SELECT r.message_id, customer_id, product_id, r.invoice_date AS returned_at,
    count(*) AS candidate_sales, max(s.invoice_date) AS sold_at
FROM fact r JOIN sales s USING (customer_id, product_id)
WHERE r.is_return AND s.invoice_date BETWEEN r.invoice_date - INTERVAL 168 HOUR AND r.invoice_date
GROUP BY ALL"""


def stream_winback_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ledger's at-risk customers who purchase again in the feed, with their revenue."""
    rfm_segments = stored(spark, data_dir, "rfm_segments").table("rfm_segments")
    job = WinbackConversions(
        spark, scratch_folder(spark), rfm_segments, load_cleaned_lines(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_WINBACK_CONVERSIONS_SQL = f"""{_MESSAGE_CTES}
SELECT customer_id, monetary_value AS prior_value, min(invoice_date) AS first_sale_at,
    {marts.ORDERS}, {marts.REVENUE}
FROM sales JOIN ({marts.RFM_SEGMENTS_SQL}) USING (customer_id)
WHERE segment = 'At Risk'
    AND day > (SELECT max(invoice_date)::DATE FROM invoice_lines WHERE invoice_no IS NOT NULL)
GROUP BY customer_id, monetary_value"""
