"""Exact co-occurrence counts for item pairs that meet a minimum support threshold.

A self-join would shuffle every pair in every basket, and one very large basket could stall the job.
This module avoids that as follows:

* Infrequent items are pruned, since they cannot be in a frequent pair. The rest are encoded as
  integer IDs, which are far cheaper than strings to copy, shuffle and count. IDs increase with
  frequency, so each pair is counted under its rarer item, which limits skew from popular items.
* The shuffle carries one row per basket and anchor item, with the co-occurring items as an array (a
  stripe). The anchor's task counts them and emits only pairs that can still reach the threshold.
  Hot anchors are salted across several tasks, and the task count scales with the number of pairs.
* Wide baskets are split into blocks rather than collected into a single array.
* Each item's two widest baskets are not expanded. A pair in three baskets must also occur in one
  that is not among either item's two widest, so it becomes a candidate there and the widest are
  only probed for it (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import total
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import spread
from tillbook.storage.scratch import materialize, stage, stage_with_size

BLOCK_SIZE = 1000
BASKETS_PER_SALT = 200_000
_UNEXPANDED_BASKETS = 2
# Pairs are small and often repeat, so this many use about as much task memory as one typical row.
_PAIRS_PER_ROW = 2


def frequent_pairs(
    items: DataFrame,
    min_baskets: int,
    block_size: int = BLOCK_SIZE,
    baskets_per_salt: int = BASKETS_PER_SALT,
) -> DataFrame:
    """Return frequent pairs ``item_a`` < ``item_b`` with their co-occurrence count, ``shared``.

    ``baskets_a`` and ``baskets_b`` are each item's total basket count. ``items`` must have distinct
    (``basket``, ``item``) rows. It is scanned several times, so it should be materialized.
    ``block_size`` and ``baskets_per_salt`` only affect performance, not the result.
    """
    basket_stats = _basket_size_stats(items, block_size)
    has_wide, row_count, narrow_pair_count = basket_stats.selectExpr(
        "count(wide) > 0", total("rows"), total("if(wide IS NULL, pairs, 0)")
    ).first()
    if has_wide:
        wide_baskets = basket_stats.filter("wide IS NOT NULL").select("wide.*")
        items = join_lookup(items, wide_baskets, ["basket"], "left")
    else:
        items = with_columns(items, width="CAST(NULL AS BIGINT)")

    # Unless the anchor is salted, a task undercounts a pair by at most the anchor's number of wide
    # baskets. Partial counts below `needed` can therefore be pruned before the shuffle.
    salts = f"ceil(count(*) / {baskets_per_salt})"
    min_count = f"if({salts} > 1, 1, {min_baskets} - count(width))"
    anchors = items.groupBy("item").agg(
        *named(baskets="count(*)", salts=salts, needed=min_count)
    )
    anchors = anchors.filter(f"baskets >= {min_baskets}").orderBy("baskets", "item")
    anchors, size = stage_with_size(
        with_columns(anchors, number="monotonically_increasing_id()")
    )
    items = join_lookup(items, anchors, ["item"], lookup_size=size).selectExpr(
        "basket", "width", "number AS item", "salts", "needed"
    )

    stripes = _narrow_stripes(
        spread(items.filter("width IS NULL"), ["basket"], row_count)
    )
    if has_wide:
        skip_n = min(_UNEXPANDED_BASKETS, min_baskets - 1)
        wide = items.filter("width IS NOT NULL")
        counts = _count_pairs_with_wide_baskets(
            stripes, narrow_pair_count, wide, skip_n, block_size
        )
    else:
        counts = _count(stripes, narrow_pair_count)
    pairs = counts.groupBy("item_a", "item_b").agg(*named(shared="sum(shared)"))
    return _decode_item_pairs(pairs.filter(f"shared >= {min_baskets}"), anchors, size)


def _basket_size_stats(items: DataFrame, block_size: int) -> DataFrame:
    """Count ``rows`` and ``pairs`` for each ``wide`` basket, and for all other baskets combined."""
    widths = items.groupBy("basket").agg(*named(width="count(*)"))
    groups = widths.groupBy(
        *named(wide=f"if(width > {block_size}, struct(basket, width), NULL)")
    )
    return materialize(
        groups.agg(*named(rows="sum(width)", pairs="sum(width * (width - 1) div 2)"))
    )


def _decode_item_pairs(pairs: DataFrame, anchors: DataFrame, size: int) -> DataFrame:
    """Map both integer IDs back to their items and put the smaller item first."""
    for side in "ab":
        key = f"item_{side}"
        lookup = anchors.selectExpr(
            f"number AS {key}", f"struct(item, baskets) AS {side}"
        )
        pairs = join_lookup(pairs, lookup, [key], lookup_size=size, costly_rows=True)
    return with_columns(pairs, first="least(a, b)", second="greatest(a, b)").select(
        *named(item_a="first.item", item_b="second.item"),
        "shared",
        *named(baskets_a="first.baskets", baskets_b="second.baskets"),
    )


def _narrow_stripes(items: DataFrame) -> DataFrame:
    members_expr = "sort_array(collect_list(struct(item, salts, needed)))"
    return (
        items.groupBy("basket")
        .agg(*named(members=members_expr))
        .selectExpr(
            "basket",
            "members.item AS in_order",
            "posexplode(members) AS (place, anchor)",
        )
        .selectExpr(
            "basket",
            "anchor.*",
            "slice(in_order, place + 2, size(in_order)) AS partners",
        )
    )


def _wide_stripes(items: DataFrame, block_size: int) -> DataFrame:
    items = with_columns(items, blocks=f"ceil(width / {block_size})")
    blocks = items.groupBy("basket", *named(block="pmod(xxhash64(item), blocks)")).agg(
        *named(members="collect_list(item)")
    )
    anchors = with_columns(items, block="explode(sequence(0, blocks - 1))")
    return anchors.join(blocks.hint("merge"), ["basket", "block"]).selectExpr(
        "basket",
        "item",
        "salts",
        "needed",
        "filter(members, other -> other > item) AS partners",
    )


def _count(stripes: DataFrame, pairs: int) -> DataFrame:
    salted = with_columns(stripes, salt="pmod(xxhash64(basket), salts)")
    return (
        spread(salted, ["item", "salt"], pairs // _PAIRS_PER_ROW)
        .selectExpr("item AS item_a", "salt", "needed", "explode(partners) AS item_b")
        .groupBy("item_a", "salt", "needed", "item_b")
        .agg(*named(shared="count(*)"))
        .filter("shared >= needed")
        .select("item_a", "item_b", "shared")
    )


def _count_pairs_with_wide_baskets(
    narrow_stripes: DataFrame,
    narrow_pairs: int,
    wide: DataFrame,
    skip_n: int,
    block_size: int,
) -> DataFrame:
    """Count pairs in the expanded baskets, then probe the unexpanded baskets for those pairs."""
    # An item accounts for at most 1 / `block_size` of the wide-basket rows, limiting window skew.
    rank = "row_number() OVER (PARTITION BY item ORDER BY width DESC, basket)"
    wide = stage(with_columns(wide, unexpanded=f"{rank} <= {skip_n}"))
    wide_stripes = _wide_stripes(wide.filter("NOT unexpanded"), block_size)
    (wide_pairs,) = wide.selectExpr(total("if(unexpanded, 0, width div 2)")).first()
    counts = stage(
        _count(union_all([narrow_stripes, wide_stripes]), narrow_pairs + wide_pairs)
    )

    skipped = (
        wide.filter("unexpanded")
        .groupBy("item")
        .agg(*named(baskets="collect_list(basket)"))
    )
    probes = counts.select("item_a", "item_b").distinct()
    for side in ("item_a", "item_b"):
        lookup = skipped.toDF(side, f"{side}_skipped")
        probes = join_lookup(probes, lookup, [side], "left", costly_rows=True)
    baskets = "array_union(coalesce(item_a_skipped, array()), coalesce(item_b_skipped, array()))"
    probes = probes.selectExpr("item_a", "item_b", f"explode({baskets}) AS basket")
    for side in ("item_a", "item_b"):
        members = wide.selectExpr("basket", f"item AS {side}")
        probes = join_lookup(
            probes, members, ["basket", side], "left_semi", costly_rows=True
        )
    return union_all([counts, probes.selectExpr("item_a", "item_b", "1L AS shared")])
