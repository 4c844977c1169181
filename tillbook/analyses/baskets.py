"""Market basket analysis. A basket is the set of distinct merchandise sold on one invoice."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.functions.expressions import named, union_all
from tillbook.model.lines import merchandise_sales
from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.graph import symmetrize_edges, connected_components, page_rank
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import spread
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import materialize, stage

MIN_SHARED_ORDERS = 3


def basket_items(lines: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Stage one row per ``basket`` and ``item``, the input to this module's other functions."""
    items = merchandise_sales(lines, rules).selectExpr(
        "invoice_id AS basket", "product_id AS item"
    )
    return stage(spread(items, items.columns).distinct())


def product_pairs(items: DataFrame, min_shared: int = MIN_SHARED_ORDERS) -> DataFrame:
    """Return co-purchased product pairs with lift and confidence in both directions."""
    pair_columns = ("product_a", "product_b", "shared_orders", "orders_a", "orders_b")
    pairs = frequent_pairs(items, min_shared).toDF(*pair_columns)
    basket_count = items.selectExpr("count(DISTINCT basket)").scalar()
    return pairs.withColumn("baskets", basket_count).selectExpr(
        *pair_columns,
        "shared_orders / orders_a AS confidence_a_to_b",
        "shared_orders / orders_b AS confidence_b_to_a",
        "double(shared_orders) * baskets / (double(orders_a) * orders_b) AS lift",
    )


def frequent_baskets(
    items: DataFrame, min_orders: int = 5, min_support: float = 0.002, max_size: int = 4
) -> DataFrame:
    """Find itemsets in at least ``min_orders`` baskets and ``min_support`` of all baskets."""
    basket_count = items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(Decimal(str(min_support)) * basket_count))
    return frequent_itemsets(items, min_count, max_size).select(
        *named(
            products="members",
            set_size="size(members)",
            shared_orders="shared",
            support=f"shared / {basket_count}",
        )
    )


def product_families(
    items: DataFrame, min_shared: int = MIN_SHARED_ORDERS, min_overlap: float = 0.1
) -> DataFrame:
    """Group products into families using the connected components of the co-purchase graph.

    Two products share an edge if the Jaccard similarity of their baskets is at least
    ``min_overlap``. A family's ID is its smallest product code; an isolated product forms its own
    family.
    """
    edges = stage(
        frequent_pairs(items, min_shared)
        .filter(f"shared >= {min_overlap}BD * (baskets_a + baskets_b - shared)")
        .selectExpr("item_a AS a", "item_b AS b")
    )
    node_dfs = [
        items.selectExpr("item AS node").distinct(),
        symmetrize_edges(edges),
        connected_components(edges),
    ]
    products = materialize(
        union_all(node_dfs)
        .groupBy("node")
        .agg(
            *named(links="count(neighbour)", component="coalesce(min(component), node)")
        )
    )
    families = products.groupBy("component").agg(
        *named(family_id="min(node)", family_size="count(*)")
    )
    return join_lookup(products, families, ["component"]).selectExpr(
        "node AS product_id", "family_id", "family_size", "links"
    )


def product_centrality(
    items: DataFrame, min_shared: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Compute PageRank for each product in the co-purchase graph, weighted by shared baskets."""
    pairs = frequent_pairs(items, min_shared)
    edges = pairs.select(*named(a="item_a", b="item_b", weight="shared"))
    return page_rank(edges).withColumnRenamed("node", "product_id")
