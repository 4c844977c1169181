"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, and a few identical baskets of 50 items have 2^50 frequent
subsets. This implementation extends itemsets one item at a time and stops at the requested size.
"""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.joins import join_lookup
from tillbook.storage.scratch import materialize, stage


def frequent_itemsets(items: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` sorted ``members`` with their basket count, ``shared``.

    ``items`` must have distinct (``basket``, ``item``) rows and should be materialized. Only items
    in a frequent pair are collected into a basket's array. If ``min_baskets`` is a fraction s of
    all baskets, there are at most (mean basket size) / s such items, however large one basket is.
    """
    pairs = materialize(frequent_pairs(items, min_baskets))
    paired_items = pairs.selectExpr("explode(array(item_a, item_b)) AS item").distinct()
    baskets = join_lookup(items, paired_items, ["item"], "left_semi").groupBy("basket")
    baskets_by_items = baskets.agg(
        *named(rest="sort_array(collect_list(item))")
    ).groupBy("rest")

    # Each prefix is an itemset found in `weight` baskets; `rest` holds its candidate extensions.
    prefixes = baskets_by_items.agg(
        *named(members="slice(rest, 1, 0)", weight="count(*)")
    )
    levels = [pairs.selectExpr("array(item_a, item_b) AS members", "shared")]
    for size in range(3, max_size + 1):
        suffixes = levels[-1].groupBy(*named(members=f"slice(members, 1, {size - 2})"))
        suffixes = suffixes.agg(*named(followers=f"collect_list(members[{size - 2}])"))
        prefixes = join_lookup(
            _extend_itemsets(prefixes), suffixes, ["members"], costly_rows=True
        )
        prefixes = with_columns(prefixes, rest="array_intersect(rest, followers)").drop(
            "followers"
        )
        prefixes = stage(prefixes.filter("size(rest) >= 2"))
        counts = (
            _extend_itemsets(_extend_itemsets(prefixes))
            .groupBy("members")
            .agg(*named(shared="sum(weight)"))
        )
        levels.append(materialize(counts.filter(f"shared >= {min_baskets}")))
    return union_all(levels)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    return prefixes.selectExpr("*", "posexplode(rest) AS (place, item)").select(
        "weight",
        *named(
            members="array_append(members, item)",
            rest="slice(rest, place + 2, size(rest))",
        ),
    )
