"""Queries for RFM customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import campaigns, segments
from tillbook.model.cleaning import clean_lines
from tillbook.model.lines import fact_lines
from tillbook.queries.inputs import load_cleaned_lines, derive_table, read_table
from tillbook.queries.marts import (
    RFM_METRICS_SQL,
    RFM_SEGMENTS_SQL,
    SEGMENT,
    rfm_metrics,
)
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql, rounded_divide_sql
from tillbook.storage.scratch import scratch_folder

_SEGMENT_AGGREGATES = (
    "count(*) AS customers, sum(monetary_value::DECIMAL(30,2))::DOUBLE AS revenue"
)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and historical revenue per segment."""
    return segments.segment_summary(derive_table(spark, data_dir, "rfm_segments"))


SEGMENT_SUMMARY_SQL = f"""
SELECT segment, {_SEGMENT_AGGREGATES} FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue, median recency and median order count per segment."""
    return segments.segment_profile(derive_table(spark, data_dir, "rfm_segments"))


SEGMENT_PROFILE_SQL = f"""
SELECT segment, {_SEGMENT_AGGREGATES}, median(recency_days::DOUBLE) AS median_recency_days,
    median(frequency::DOUBLE) AS median_orders
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment"""


def customer_value_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer for a scatter plot of order count against monetary value."""
    return segments.customer_value_points(derive_table(spark, data_dir, "rfm_segments"))


CUSTOMER_VALUE_POINTS_SQL = f"""
SELECT * EXCLUDE (r_score, f_score, m_score, rfm_score) FROM ({RFM_SEGMENTS_SQL})"""


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue share per customer decile to measure revenue concentration."""
    return segments.customer_concentration(rfm_metrics(spark, data_dir))


CUSTOMER_CONCENTRATION_SQL = f"""
SELECT tile, count(*) AS customers, min(monetary_value) AS smallest_value,
    sum(worth)::DOUBLE AS revenue,
    {rounded_divide_sql("sum(worth)", "sum(sum(worth)) OVER ()")} AS revenue_share,
    {rounded_divide_sql("sum(sum(worth)) OVER (ORDER BY tile)", "sum(sum(worth)) OVER ()")}
        AS cumulative_share
FROM (
    SELECT *, monetary_value::DECIMAL(30,2) AS worth,
        ntile(10) OVER (ORDER BY monetary_value DESC, customer_id) AS tile
    FROM ({RFM_METRICS_SQL})
)
GROUP BY tile"""


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 at-risk customers by monetary value."""
    return segments.at_risk_customers(derive_table(spark, data_dir, "rfm_segments"))


AT_RISK_CUSTOMERS_SQL = f"""
SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({RFM_SEGMENTS_SQL})
WHERE r_score <= 2 AND f_score >= 3 ORDER BY monetary_value DESC, customer_id LIMIT 25"""


def winback_campaign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign and store treatment and control arms for all at-risk customers, balanced by value."""
    return campaigns.store_campaign(
        derive_table(spark, data_dir, "rfm_segments"), scratch_folder(spark)
    )


def winback_campaign_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treatment and control arms on invoice feed sales after the last ledger date."""
    messages_df = read_table(spark, data_dir, "invoice_feed").dropDuplicates(
        ["message_id"]
    )
    lines_df = fact_lines(clean_lines(messages_df))
    last_ledger_day = (
        fact_lines(load_cleaned_lines(spark, data_dir)).selectExpr("max(day)").scalar()
    )
    audience_df = winback_campaign_split(spark, data_dir)
    return campaigns.evaluate_campaign(
        audience_df, lines_df.filter(lines_df["day"] > last_ledger_day)
    )


def segments_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monetary score and segment before and after deducting returns."""
    segments_df = derive_table(spark, data_dir, "rfm_segments")
    return segments.segments_net_of_returns(
        segments_df, load_cleaned_lines(spark, data_dir)
    )


SEGMENTS_NET_OF_RETURNS_SQL = f"""{LINE_CTES},
refunds AS (SELECT customer_id, coalesce(sum(refund), 0) AS refunded FROM fact GROUP BY 1),
gross AS ({RFM_SEGMENTS_SQL}),
net AS (
    SELECT customer_id, r_score, f_score,
        {round_money_sql("monetary_value::DECIMAL(30,2) - refunded")} AS net_value,
        ntile(5) OVER (ORDER BY net_value, customer_id) AS m_score
    FROM gross JOIN refunds USING (customer_id)
)
SELECT customer_id, monetary_value, m_score, segment, net_value, net_m_score, net_segment
FROM gross
JOIN (SELECT customer_id, net_value, m_score AS net_m_score, {SEGMENT} AS net_segment FROM net)
USING (customer_id)"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions between consecutive quarter ends."""
    return segments.segment_migration(load_cleaned_lines(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""{LINE_CTES},
quarters AS (
    SELECT unnest(
        generate_series(date_trunc('quarter', min(day)), max(day), INTERVAL 3 MONTH)
    )::DATE AS quarter_start
    FROM fact
),
scored AS (
    SELECT quarter_start, customer_id,
        6 - ntile(5) OVER (w ORDER BY max(day) DESC, customer_id) AS r_score,
        ntile(5) OVER (w ORDER BY count(DISTINCT invoice_id), customer_id) AS f_score,
        ntile(5) OVER (w ORDER BY round(sum(amount), 2), customer_id) AS m_score
    FROM quarters JOIN sales ON day < quarter_start + INTERVAL 3 MONTH
    WHERE customer_id IS NOT NULL GROUP BY quarter_start, customer_id
    WINDOW w AS (PARTITION BY quarter_start)
),
moves AS (
    SELECT quarter_start, {SEGMENT} AS to_segment,
        lag({SEGMENT}, 1, 'New') OVER (PARTITION BY customer_id ORDER BY quarter_start)
            AS from_segment
    FROM scored
)
SELECT quarter_start, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL"""
