"""Machine learning queries. The tests check model accuracy on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import anomalies, buyers, clusters, demand, recommendations
from tillbook.queries.inputs import load_cleaned_lines, derive_table


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six clusters for comparison with the rule-based segments."""
    return clusters.customer_clusters(derive_table(spark, data_dir, "rfm_segments"))


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repurchase probability and actual outcome for the last 90 days."""
    return buyers.repurchase_propensity(load_cleaned_lines(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual revenue for the last 90 days."""
    return buyers.customer_value_forecast(load_cleaned_lines(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last four full weeks."""
    return demand.product_demand_forecast(load_cleaned_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommendations.product_recommendations(load_cleaned_lines(spark, data_dir))


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by anomaly score to identify likely data entry errors or abuse."""
    return anomalies.unusual_invoices(load_cleaned_lines(spark, data_dir))
