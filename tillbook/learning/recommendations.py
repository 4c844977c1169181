"""Top-N recommendations of products that each buyer has not yet purchased.

The model is a set of association rules: "baskets containing A often contain B". A product's score
for a buyer is the summed confidence of the rules linking their past purchases to it, plus its share
of all purchases. The result is the exact top ``n`` over the full catalog without a cross join:
products with no matching rule rank by popularity alone, and the top ``n`` of those that a buyer has
not purchased are among the ``n`` + (number purchased) most popular.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analyses.baskets import MIN_SHARED_ORDERS
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import total
from tillbook.learning.holdout import HOLDOUT_DAYS, with_holdout_day
from tillbook.model.lines import HAS_CUSTOMER, merchandise_sales
from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import spread
from tillbook.operators.ranking import top_per_group, with_position
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import stage, stage_with_size

MIN_CONFIDENCE = 0.1
# Pseudocount added to the antecedent's basket count, to shrink confidence for rare products.
PRIOR_BASKETS = 10
_PAGE_SIZE = 10_000
_PURCHASE = ["customer_id", "product_id"]


def product_recommendations(
    lines: DataFrame,
    n: int = 10,
    backtest: bool = True,
    rules: TradingRules = DEFAULT_RULES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend ``n`` new products per existing buyer; ``bought_later`` flags holdout purchases."""
    sale_lines = merchandise_sales(lines, rules).filter(HAS_CUSTOMER)
    sale_lines = with_holdout_day(sale_lines, lines, HOLDOUT_DAYS if backtest else 0)
    purchases = stage(
        sale_lines.groupBy(_PURCHASE).agg(*named(owned="min(holdout_day) < 0"))
    )
    past_purchases = purchases.filter("owned")
    popularity = _popularity(past_purchases)

    # Join popularity onto the rules to avoid joining it onto the much larger candidate set.
    associations = _association_rules(
        sale_lines.filter("holdout_day < 0"), min_confidence
    )
    popularity_lookup = popularity.selectExpr("product_id AS suggestion", "popularity")
    associations, associations_size = stage_with_size(
        join_lookup(associations, popularity_lookup, ["suggestion"], costly_rows=True)
    )
    suggestions = join_lookup(
        past_purchases, associations, ["product_id"], lookup_size=associations_size
    ).selectExpr("customer_id", "suggestion AS product_id", "confidence", "popularity")
    candidate_rows = union_all(
        [suggestions, _popular_candidates(past_purchases, popularity, n), purchases]
    )
    candidates = (
        spread(
            candidate_rows,
            _PURCHASE,
            _estimate_candidate_rows(purchases, associations, popularity, n),
        )
        .groupBy(_PURCHASE)
        .agg(
            *named(
                evidence="sum(confidence)",
                share="max(popularity)",
                owned="bool_or(owned)",
            )
        )
        .filter("evidence IS NOT NULL AND owned IS NOT TRUE")
    )
    scored = with_columns(
        candidates, score="evidence / 1e6 + share", bought_later="owned IS FALSE"
    )
    top_n = top_per_group(scored, ["customer_id"], [F.desc("score"), "product_id"], n)
    return top_n.select(
        "customer_id", "position", "product_id", "score", "bought_later"
    )


def _estimate_candidate_rows(
    purchases: DataFrame, associations: DataFrame, popularity: DataFrame, n: int
) -> int:
    """Estimate the total row count of suggestions, popular candidates and purchases in advance."""
    by_product = union_all([associations, popularity]).groupBy("product_id")
    fan_out = by_product.agg(*named(suggestions="count(suggestion) * max(buyers)"))
    other_counts = purchases.selectExpr(
        f"2 * count(*) + {n} * approx_count_distinct(customer_id)"
    )
    return fan_out.selectExpr(total("suggestions")).first()[0] + other_counts.first()[0]


def _association_rules(sale_lines: DataFrame, min_confidence: float) -> DataFrame:
    """Mine ``product_id`` -> ``suggestion`` rules, with confidence in millionths for exact sums."""
    items = sale_lines.selectExpr("invoice_id AS basket", "product_id AS item")
    items = stage(spread(items, items.columns).distinct())
    both_directions = "stack(2, item_a, baskets_a, item_b, item_b, baskets_b, item_a)"
    confidence = f"shared / (baskets + {PRIOR_BASKETS})"
    return (
        frequent_pairs(items, MIN_SHARED_ORDERS)
        .selectExpr("shared", f"{both_directions} AS (product_id, baskets, suggestion)")
        .filter(f"{confidence} >= {min_confidence}")
        .select(
            "product_id", "suggestion", *named(confidence=f"floor({confidence} * 1e6)")
        )
    )


def _popularity(past_purchases: DataFrame) -> DataFrame:
    buyer_counts = past_purchases.groupBy("product_id").agg(*named(buyers="count(*)"))
    ranked = with_position(buyer_counts, [F.desc("buyers"), "product_id"])
    return stage(with_columns(ranked, popularity=f"buyers / {past_purchases.count()}"))


def _popular_candidates(
    past_purchases: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return the most popular products per buyer, paged to avoid skew from large accounts."""
    pages = (
        past_purchases.groupBy("customer_id")
        .agg(*named(depth=f"count(*) + {n}"))
        .selectExpr("*", f"explode(sequence(1L, depth, {_PAGE_SIZE}L)) AS first")
        .repartition("customer_id", "first")
    )
    positions_expr = (
        f"explode(sequence(first, least(depth, first + {_PAGE_SIZE - 1}))) AS position"
    )
    customer_positions = pages.selectExpr("customer_id", positions_expr)
    ranked = popularity.select("position", "product_id", "popularity")
    candidates = join_lookup(customer_positions, ranked, ["position"])
    return candidates.selectExpr(
        "customer_id", "product_id", "0L AS confidence", "popularity"
    )
