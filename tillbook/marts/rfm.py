"""Recency, frequency and monetary value (RFM) scoring and segmentation for known customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.dates import day_diff
from tillbook.functions.expressions import with_columns, named
from tillbook.marts.measures import ORDERS, REVENUE
from tillbook.model.lines import HAS_CUSTOMER, fact_lines
from tillbook.operators.ranking import with_tile
from tillbook.storage.scratch import materialize

QUINTILES = 5
MEASURES = {
    "r_score": "recency_days",
    "f_score": "frequency",
    "m_score": "monetary_value",
}

AT_RISK = "At Risk"

# Marketing segment rules, evaluated in order. The first match determines the segment.
SEGMENT_RULES = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal": "r_score >= 3 AND f_score >= 3",
    "Promising": "r_score >= 4 AND f_score <= 2",
    AT_RISK: "r_score <= 2 AND f_score >= 3",
    "Hibernating": "r_score = 1 AND f_score <= 2",
    "Needs Attention": "true",
}


def prepare_rfm_lines(lines: DataFrame) -> DataFrame:
    """Return fact lines with customer and invoice ids nulled except on sales to known customers.

    Masked lines are kept because they can determine the latest date in the data. They group under
    a null customer id, so one aggregation yields both the customer metrics and the snapshot date.
    """
    return _mask_non_buyer_ids(fact_lines(lines))


def _mask_non_buyer_ids(facts: DataFrame) -> DataFrame:
    return with_columns(
        facts,
        customer_id="if(is_sale, customer_id, NULL)",
        invoice_id=f"if(is_sale AND {HAS_CUSTOMER}, invoice_id, NULL)",
    )


def with_recency(customer_totals: DataFrame) -> DataFrame:
    """Add ``recency_days`` since ``last_sale_date`` to aggregated ``prepare_rfm_lines`` output.

    The snapshot date is the day after the latest fact line of any type, so recency is at least 1.
    """
    snapshot = customer_totals.selectExpr("date_add(max(last_sale_date), 1)").scalar()
    customers = customer_totals.filter(HAS_CUSTOMER).withColumn("snapshot", snapshot)
    return with_columns(
        customers, recency_days=day_diff("last_sale_date", "snapshot")
    ).drop("snapshot")


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute days since the last purchase, order count and total spend per known customer."""
    return metrics_from_facts(fact_lines(lines))


def metrics_from_facts(facts: DataFrame) -> DataFrame:
    """Compute ``rfm_metrics`` from ``fact_lines`` or their order summary."""
    customer_totals = materialize(
        _mask_non_buyer_ids(facts)
        .groupBy("customer_id")
        .agg(
            *named(last_sale_date="max(day)", frequency=ORDERS, monetary_value=REVENUE)
        )
    )
    return with_recency(customer_totals).select("customer_id", *MEASURES.values())


def rfm_scores(metrics: DataFrame, period_cols: Sequence[str] = ()) -> DataFrame:
    """Score each measure by exact quintile (5 is best), breaking ties by ascending customer id.

    Quintiles are assigned by row position, so equal values can get different scores. All three
    measures are ranked in one distributed sort, partitioned by ``period_cols``.
    """
    measures = list(MEASURES.values())
    unpivoted = metrics.selectExpr(
        *period_cols,
        "customer_id",
        f"posexplode(array({', '.join(measures)})) AS (measure, value)",
    )
    ranked = with_tile(
        unpivoted, QUINTILES, ["value", "customer_id"], [*period_cols, "measure"]
    )

    def pivot(column: str, measure: str) -> str:
        return f"max({column}) FILTER (WHERE measure = {measures.index(measure)})"

    dtypes = dict(metrics.dtypes)
    scored = ranked.groupBy(*period_cols, "customer_id").agg(
        *named(
            **{
                name: f"CAST({pivot('value', name)} AS {dtypes[name]})"
                for name in measures
            }
        ),
        *named(
            **{
                score: quintile_to_score(score, pivot("tile", name))
                for score, name in MEASURES.items()
            }
        ),
    )
    return with_columns(
        scored, rfm_score="CAST(r_score * 100 + f_score * 10 + m_score AS STRING)"
    )


def quintile_to_score(score_col: str, quintile: str) -> str:
    """Convert an ascending quintile to a score. Recency is inverted, as fewer days are better."""
    return f"{QUINTILES + 1} - ({quintile})" if score_col == "r_score" else quintile


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add each customer's marketing ``segment``."""
    cases = " ".join(
        f"WHEN {rule} THEN '{segment}'" for segment, rule in SEGMENT_RULES.items()
    )
    return with_columns(scores, segment=f"CASE {cases} END")


def segment_buyers(lines: DataFrame) -> DataFrame:
    """Build the ``rfm_segments`` mart from cleaned lines."""
    return rfm_segments(rfm_scores(rfm_metrics(lines)))
