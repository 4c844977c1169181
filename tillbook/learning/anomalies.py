"""Anomaly scoring that ranks invoices as possible data entry errors or abuse.

Baselines are estimated from the lines themselves on a log scale, using medians and quartiles
because they are robust to the outliers being detected. Each signal is measured in robust standard
deviations:

* ``price``: how far a line's price is from the product's median, in either direction.
* ``quantity``: how far a line's quantity exceeds the product's median, adjusted for the customer's
  typical quantities so that a wholesaler's normal order is not flagged.
* ``order_value``: how far the invoice's value exceeds the customer's typical order.
* ``refund``: how far a return exceeds the customer's lifetime purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import round_money, total
from tillbook.model.lines import HAS_CUSTOMER, sales_and_returns
from tillbook.operators.joins import is_hot_key, join_lookup
from tillbook.operators.partitioning import estimated_rows, spread
from tillbook.operators.ranking import with_position
from tillbook.session import get_broadcast_threshold
from tillbook.storage.scratch import stage, stage_with_size

SIGNALS = ("price", "quantity", "order_value", "refund")
REVIEW_SCORE = 5.0

# Lower bounds on the spreads, so that a product with one list price doesn't flag every discount.
MIN_PRICE_SPREAD = 0.2
MIN_SIZE_SPREAD = 0.6
# Number of observations at which a baseline gets a shrinkage weight of 0.5.
HALF_TRUST = 2
# Invoices with more lines than this may be salted across several tasks.
_HUGE_INVOICE_LINES = 50_000


def unusual_invoices(lines: DataFrame, review_score: float = REVIEW_SCORE) -> DataFrame:
    """Rank invoices with a sale or return by descending ``score``, per invoice and customer.

    ``score`` is the strongest signal and ``reason`` is its name. For price and quantity anomalies,
    ``product_id`` identifies the line. ``needs_review`` flags scores of at least ``review_score``.
    """
    invoices = _with_customer_features(stage(_line_features(sales_and_returns(lines))))
    reason_cases = " ".join(f"WHEN {signal} THEN '{signal}'" for signal in SIGNALS)
    scored = with_columns(invoices, score=f"greatest(0D, {', '.join(SIGNALS)})")
    with_reasons = with_columns(
        scored, reason=f"CASE score WHEN 0 THEN NULL {reason_cases} END"
    ).select(
        "invoice_id",
        "customer_id",
        "invoice_day",
        *named(
            net_value=round_money("revenue - returned"),
            score="round(score, 4)",
            reason="reason",
            product_id="CASE reason WHEN 'price' THEN odd_price WHEN 'quantity' THEN odd_size END",
            needs_review=f"score >= {review_score}",
        ),
    )
    ranked = with_position(with_reasons, [F.desc("score"), "invoice_id", "customer_id"])
    return ranked.select("position", *with_reasons.columns)


def _robust_baseline(value: str, min_spread: float) -> str:
    """Build a SQL aggregate of the median, IQR-based spread and shrinkage weight of ``value``."""
    quartiles = f"percentile_approx({value}, array(0.25, 0.5, 0.75), 1000)"
    return f"""struct(
        {quartiles}[1] AS usual,
        greatest(({quartiles}[2] - {quartiles}[0]) / 1.349, {min_spread}D) AS spread,
        count({value}) / (count({value}) + {HALF_TRUST}) AS trust
    )"""


def _line_features(lines: DataFrame) -> DataFrame:
    """Aggregate totals and maximum deviations from product baselines per invoice and customer."""
    lines = with_columns(
        lines, log_price="ln(unit_price)", log_size="ln(abs(quantity))"
    )
    price_agg = _robust_baseline("log_price", MIN_PRICE_SPREAD)
    size_agg = _robust_baseline("log_size", MIN_SIZE_SPREAD)
    by_product = lines.filter("product_id IS NOT NULL").groupBy("product_id")
    baselines, baselines_size = stage_with_size(
        by_product.agg(*named(prices=price_agg, sizes=size_agg))
    )
    deviations = with_columns(
        join_lookup(
            lines, baselines, ["product_id"], "left", lookup_size=baselines_size
        ),
        price="abs(log_price - prices.usual) / prices.spread * prices.trust",
        size="(log_size - sizes.usual) / sizes.spread * sizes.trust",
    )
    if baselines_size > get_broadcast_threshold(lines.sparkSession):
        # The join split each invoice across partitions. Aggregating now would shuffle a wide
        # partial aggregate for nearly every line, so repartition the narrower lines first.
        is_hot_invoice = is_hot_key(lines, ["invoice_id"], _HUGE_INVOICE_LINES)
        salt = F.expr(
            f"if({is_hot_invoice}, xxhash64(product_id, day, price, size), customer_id)"
        )
        deviations = spread(deviations, ["invoice_id", salt], estimated_rows(lines))
    return deviations.groupBy("invoice_id", "customer_id").agg(
        *named(
            invoice_day="min(day)",
            revenue=total("revenue"),
            returned=total("returned"),
            price="max(price)",
            odd_price="max_by(product_id, (price, product_id))",
            largest_size="max(size)",
            mean_size="avg(size)",
            odd_size="max_by(product_id, (size, product_id))",
        )
    )


def _with_customer_features(invoices: DataFrame) -> DataFrame:
    """Add customer-relative signals, using global baselines for infrequent or unknown customers."""
    invoices = with_columns(invoices, log_value="ln(revenue)")
    customers = invoices.filter(HAS_CUSTOMER).groupBy("customer_id")
    customers = customers.agg(
        *named(
            own_values=_robust_baseline("log_value", MIN_SIZE_SPREAD),
            own_sizes=_robust_baseline("mean_size", MIN_SIZE_SPREAD),
            bought="sum(revenue)",
        )
    )
    global_baseline = invoices.selectExpr(
        _robust_baseline("log_value", MIN_SIZE_SPREAD)
    ).scalar()
    joined = join_lookup(invoices, customers, ["customer_id"], "left")

    def shrink_to_global(field: str) -> str:
        adjustment = f"own_values.trust * (own_values.{field} - all_values.{field})"
        return f"(all_values.{field} + coalesce({adjustment}, 0))"

    return with_columns(
        joined.withColumn("all_values", global_baseline),
        quantity="largest_size - greatest(0, own_sizes.usual * own_sizes.trust)",
        order_value=f"(log_value - {shrink_to_global('usual')}) / {shrink_to_global('spread')}",
        refund=f"(log1p(returned) - log1p(bought)) / {MIN_SIZE_SPREAD}D",
    )
