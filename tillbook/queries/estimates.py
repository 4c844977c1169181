"""Sketch-based approximate queries. The tests check results against their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import estimates
from tillbook.marts.rfm import rfm_metrics
from tillbook.queries.inputs import load_cleaned_lines
from tillbook.storage.scratch import scratch_folder


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by month and market from stored daily sketches."""
    path = scratch_folder(spark)
    estimates.store_daily_sketches(load_cleaned_lines(spark, data_dir), path)
    return estimates.approx_distinct_rollup(estimates.read_daily_sketches(spark, path))


def approx_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's low, median and high price."""
    return estimates.approx_product_prices(load_cleaned_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers using approximate quintile boundaries."""
    return estimates.approx_rfm_scores(rfm_metrics(load_cleaned_lines(spark, data_dir)))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequently sold products without counting every product."""
    return estimates.approx_best_sellers(load_cleaned_lines(spark, data_dir))
