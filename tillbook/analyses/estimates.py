"""Cheaper approximations of exact metrics, using mergeable sketches built over all lines."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses.trends import ALL, UNKNOWN
from tillbook.functions.dates import year_month
from tillbook.functions.expressions import SKETCH_SHARD, with_columns, named
from tillbook.marts.rfm import MEASURES, QUINTILES, rfm_segments, quintile_to_score
from tillbook.model.lines import merchandise_sales, sales
from tillbook.operators.borders import approximate_tiles
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.versions import VersionStore

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a price percentile is at most 1 / PRICE_ACCURACY.
PRICE_ACCURACY = 1000


def store_daily_sketches(raw: DataFrame, path: str) -> None:
    """Publish one row per day and country, with HyperLogLog sketches of orders and customers."""
    sketches = (
        sales(raw)
        .groupBy("day", *named(country=f"coalesce(country, '{UNKNOWN}')"))
        .agg(
            *named(
                sale_lines="count(*)",
                # Hash the ID first because the sketch ignores empty strings.
                orders=f"hll_sketch_agg(xxhash64(invoice_id), {HLL_PRECISION})",
                customers=f"hll_sketch_agg(customer_id, {HLL_PRECISION})",
            )
        )
    )
    with VersionStore(raw.sparkSession, path).publish() as version_dir:
        sketches.write.parquet(version_dir)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sketches. Filter them by ``day`` or ``country`` for custom rollups."""
    return spark.read.parquet(
        VersionStore(spark, path).current("table of daily sketches")
    )


def approx_distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by month and country from sketches, with subtotals."""
    totals = (
        with_columns(sketches, year_month=year_month("day"))
        .cube("year_month", "country")
        .agg(
            *named(
                rollup_level="CAST(grouping_id() AS INT)",
                sale_lines="sum(sale_lines)",
                approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
                approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
    )
    return totals.fillna(ALL).selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def approx_product_prices(raw: DataFrame) -> DataFrame:
    """Return each product's exact price range and approximate p10, median and p90 prices."""
    quantiles = f"percentile_approx(unit_price, array(0.1, 0.5, 0.9), {PRICE_ACCURACY})"
    return (
        raw.filter("product_id IS NOT NULL AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            *named(
                price_count="count(*)",
                min_price="min(unit_price)",
                p10_price=f"{quantiles}[0]",
                median_price=f"{quantiles}[1]",
                p90_price=f"{quantiles}[2]",
                max_price="max(unit_price)",
            )
        )
    )


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score and segment customers by approximate quintiles, without sorting or shuffling them."""
    quintiles = approximate_tiles(
        metrics, list(MEASURES.values()), "customer_id", QUINTILES
    )
    scores = {
        score: quintile_to_score(score, quintiles[measure])
        for score, measure in MEASURES.items()
    }
    return rfm_segments(with_columns(metrics, **scores))


def approx_best_sellers(
    lines: DataFrame, share: float = 0.005, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate which products appear on at least ``share`` of each month's merchandise sale lines.

    The bounded top-k sketch is sized for an error below ``share / 4`` and the threshold is
    ``0.75 * share``, so no product at ``share`` is missed and none below ``share / 2`` is returned.
    """
    k = math.ceil(2 / share)
    sketch = f"approx_top_k_accumulate(product_id, {10 * k})"
    merged_sketch = f"approx_top_k_combine(sketch, {10 * k})"
    top_k = f"approx_top_k_estimate({merged_sketch}, {k})"
    return (
        with_columns(merchandise_sales(lines, rules), shard=SKETCH_SHARD)
        .groupBy("month", "shard")
        .agg(*named(lines="count(*)", sketch=sketch))
        .groupBy("month")
        .agg(*named(month_lines="sum(lines)", leaders=top_k))
        .selectExpr(
            "month", "month_lines", "inline(leaders) AS (product_id, approx_lines)"
        )
        .filter(f"approx_lines >= {0.75 * share!r}D * month_lines")
        .select("month", "product_id", "month_lines", "approx_lines")
    )
