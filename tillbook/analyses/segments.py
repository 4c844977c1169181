"""RFM segment summaries, campaign audiences and segment migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_diff, month_sequence
from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import exact, round_money, ratio
from tillbook.marts.rfm import (
    AT_RISK,
    MEASURES,
    QUINTILES,
    prepare_rfm_lines,
    rfm_scores,
    rfm_segments,
)
from tillbook.model.lines import HAS_CUSTOMER, fact_lines
from tillbook.operators.ranking import with_tile
from tillbook.storage.scratch import materialize

_SEGMENT_AGGREGATES = {
    "customers": "count(*)",
    "revenue": round_money(f"sum({exact('monetary_value')})"),
}


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Return the customer count and historical revenue per segment."""
    return rfm.groupBy("segment").agg(*named(**_SEGMENT_AGGREGATES))


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Return the segment summary with exact medians of recency and order count.

    ``median`` keeps one counter per distinct value. Distinct recencies are bounded by the date
    range, and k distinct order counts require at least k(k+1)/2 orders, so both aggregation buffers
    stay small regardless of the number of customers.
    """
    median_aggs = {
        "median_recency_days": "median(recency_days)",
        "median_orders": "median(frequency)",
    }
    return rfm.groupBy("segment").agg(*named(**_SEGMENT_AGGREGATES, **median_aggs))


def customer_value_points(rfm: DataFrame) -> DataFrame:
    """Select each customer's RFM measures and segment, for plotting order count against value."""
    return rfm.select("customer_id", *MEASURES.values(), "segment")


def customer_concentration(metrics: DataFrame, tiles: int = 10) -> DataFrame:
    """Compute the revenue share of each equal-sized ``tile`` of known customers, highest value first."""
    ranked = with_tile(metrics, tiles, [F.desc("monetary_value"), "customer_id"])
    tile_totals = ranked.groupBy("tile").agg(
        *named(
            customers="count(*)",
            smallest_value="min(monetary_value)",
            revenue=f"sum({exact('monetary_value')})",
        )
    )
    return with_columns(
        with_columns(
            tile_totals,
            overall="sum(revenue) OVER ()",
            so_far="sum(revenue) OVER (ORDER BY tile)",
        ),
        revenue=round_money("revenue"),
        revenue_share=ratio("revenue", "overall"),
        cumulative_share=ratio("so_far", "overall"),
    ).drop("overall", "so_far")


def filter_at_risk(rfm: DataFrame) -> DataFrame:
    """Filter to the at-risk segment: previously frequent customers with no recent orders."""
    return rfm.filter(f"segment = '{AT_RISK}'")


def at_risk_customers(rfm: DataFrame, n: int = 25) -> DataFrame:
    """Return a win-back list of the top ``n`` at-risk customers by value, then ID ascending."""
    at_risk = filter_at_risk(rfm).select(
        "customer_id", *MEASURES.values(), "rfm_score", "segment"
    )
    return at_risk.orderBy(F.desc("monetary_value"), "customer_id").limit(n)


def segments_net_of_returns(rfm: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each customer's monetary score and segment before and after deducting returns.

    The RFM mart scores gross sales, so a large order can classify a customer as a champion even if
    it was cancelled immediately.
    """
    returns = fact_lines(lines).filter(f"is_return AND {HAS_CUSTOMER}")
    refunds = returns.groupBy("customer_id").agg(*named(returned="sum(returned)"))
    customers = with_columns(
        rfm.join(refunds, "customer_id", "left"),
        net_value=round_money(f"{exact('monetary_value')} - coalesce(returned, 0)"),
        gross="struct(m_score, segment)",
    )
    rescored = with_columns(
        with_tile(customers, QUINTILES, ["net_value", "customer_id"]), m_score="tile"
    )
    return rfm_segments(rescored).select(
        "customer_id",
        "monetary_value",
        "gross.*",
        *named(net_value="net_value", net_m_score="m_score", net_segment="segment"),
    )


def segment_migration(lines: DataFrame) -> DataFrame:
    """Segment customers as of each quarter end and count quarter-over-quarter transitions."""
    segments = rfm_segments(rfm_scores(quarterly_rfm_metrics(lines), ["quarter_start"]))
    previous_segment = (
        "lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY quarter_start)"
    )
    transitions = with_columns(
        segments, from_segment=previous_segment, to_segment="segment"
    )
    customer_count = named(customers="count(*)")
    return transitions.groupBy("quarter_start", "from_segment", "to_segment").agg(
        *customer_count
    )


def quarterly_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute each customer's cumulative RFM measures at every quarter end since their first purchase.

    The input is scanned once and aggregated to one row per customer and quarter. Recency is measured
    at quarter end, which gives the same ranking as measuring it on the quarter's last trading day.
    """
    order_quarters = (
        prepare_rfm_lines(lines)
        .groupBy("customer_id", "invoice_id", *named(quarter="trunc(day, 'quarter')"))
        .agg(*named(last_day="max(day)", revenue="sum(revenue)"))
    )
    invoice_first_quarter = "min(quarter) OVER (PARTITION BY customer_id, invoice_id)"
    customer_quarters = materialize(
        with_columns(order_quarters, is_new=f"quarter = {invoice_first_quarter}")
        .groupBy("customer_id", "quarter")
        .agg(
            *named(
                last_day="max(last_day)",
                revenue="sum(revenue)",
                orders="count_if(is_new)",
            )
        )
    )
    final_quarter = customer_quarters.selectExpr("max(quarter)").scalar()
    quarter_window = "OVER (PARTITION BY customer_id ORDER BY quarter)"
    cumulative = with_columns(
        customer_quarters.filter(HAS_CUSTOMER).withColumn(
            "final_quarter", final_quarter
        ),
        frequency=f"sum(orders) {quarter_window}",
        monetary_value=round_money(f"sum(revenue) {quarter_window}"),
        holds_until=f"coalesce(add_months(lead(quarter) {quarter_window}, -3), final_quarter)",
    )
    forward_filled = with_columns(
        cumulative,
        quarter_start=f"explode({month_sequence('quarter', 'holds_until', 3)})",
    )
    return with_columns(
        forward_filled,
        recency_days=day_diff("last_day", "add_months(quarter_start, 3)"),
    ).select("quarter_start", "customer_id", *MEASURES.values())
