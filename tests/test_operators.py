"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect, collect_rows
from tillbook.errors import ConvergenceError
from tillbook.operators import ranking
from tillbook.operators.borders import approximate_tiles
from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.graph import connected_components, page_rank
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import join_lookup
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.timeline import totals_as_of
from tillbook.queries.baskets import PRODUCT_PAIRS_SQL, product_centrality
from tillbook.storage.scratch import stage, stage_with_size


def create_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return stage(spark.createDataFrame(rows, "basket int, item int"))


def reference_frequent_itemsets(
    baskets, size: int, min_baskets: int
) -> list[tuple[list[int], int]]:
    counts = Counter(
        subset for items in baskets for subset in combinations(sorted(items), size)
    )
    return [
        (list(subset), count)
        for subset, count in counts.items()
        if count >= min_baskets
    ]


def test_tiles_match_ntile_for_small_groups(unusual_spark):
    df = unusual_spark.range(1, 24).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS member"
    )
    df = df.selectExpr("*", "member % 3 AS value")
    expected_df = df.selectExpr(
        "*", "ntile(5) OVER (PARTITION BY size ORDER BY value, member)"
    )
    actual_df = ranking.with_tile(df, 5, ["value", "member"], ["size"])
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_running_sum_matches_window_function(unusual_spark):
    df = unusual_spark.range(2000).selectExpr("id", "pmod(hash(id), 7) AS value")
    expected_df = df.selectExpr(
        "*", "sum(value) OVER (ORDER BY value, id)", "sum(value) OVER ()"
    )
    actual_df = ranking.with_running_sum(df, "value", ["value", "id"])
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_row_numbers_are_consecutive_for_duplicates_in_skewed_partitions(spark):
    df = (
        spark.range(0, 1000, 1, 9).filter("id < 50 OR id > 600").selectExpr("1 AS same")
    )
    numbered_rows = ranking.number_stored_rows(stage(df), "true", "line").collect()
    assert sorted(row.line for row in numbered_rows) == list(range(1, 450))


@pytest.mark.parametrize(
    "kept", ["true", "false", "id < 300", "id > 640", "nullif(id % 3, 0) > 1"]
)
def test_row_numbers_are_consecutive_regardless_of_file_splits(spark, tmp_path, kept):
    df = spark.range(0, 900, 1, 3)
    path = f"{tmp_path}/a b%20c"
    df.write.option("parquet.block.size", 512).parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    numbered_df = ranking.number_stored_rows(session.read.parquet(path), kept, "line")
    actual = collect_rows(numbered_df.select("*"))
    assert sorted(line for _, line in actual) == list(range(1, len(actual) + 1))
    assert_same_rows([row[:1] for row in actual], collect_rows(df.filter(kept)))

    session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(collect_rows(numbered_df.select("*")), actual)


def test_percentiles_match_numpy(unusual_spark):
    rng = random.Random(2)

    def random_value() -> float:
        return rng.choice(
            [rng.lognormvariate(0, 4), -rng.random(), 0.0, 5 + rng.random() / 1e4]
        )

    rows = [
        (group, random_value(), weight)
        for group, size in enumerate([1, 2, 3, 10, 500])
        for weight in rng.choices([1, 1, 4], k=size)
    ]
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.9, "top": 1.0}
    df = unusual_spark.createDataFrame(rows, "key int, value double, copies int")
    actual = collect_rows(
        exact_percentiles(df, ["key"], "value", quantiles, weight="copies")
    )
    assert len(actual) == 5
    for key, *percentiles in actual:
        values = [
            value
            for group, value, copies in rows
            if group == key
            for _ in range(copies)
        ]
        expected = np.quantile(values, list(quantiles.values()))
        assert percentiles == pytest.approx(list(expected), rel=1e-12)


def test_totals_as_of_match_full_event_scan(unusual_spark):
    rng = random.Random(3)

    def random_key_and_time() -> tuple[int, datetime]:
        return rng.randrange(4), datetime(1969, 12, 31) + timedelta(
            minutes=20 * rng.randrange(150)
        )

    events = [(*random_key_and_time(), value, value) for value in range(200)]
    probes = [random_key_and_time() for _ in range(200)] + [(9, datetime(2024, 1, 1))]
    expected = []
    for key, as_of in set(probes):
        prior_values = [
            event[2] for event in events if event[0] == key and event[1] <= as_of
        ]
        totals = (
            (sum(prior_values), max(prior_values)) if prior_values else (None, None)
        )
        expected.append((key, as_of, *totals))

    actual_df = totals_as_of(
        unusual_spark.createDataFrame(
            events, "key int, moment timestamp_ntz, added int, peak int"
        ),
        unusual_spark.createDataFrame(probes, "key int, moment timestamp_ntz"),
        ["key"],
        {"added": "sum", "peak": "max"},
    )
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(unusual_spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN NULL WHEN 2 THEN 7 ELSE id END AS key"
    )
    df = unusual_spark.range(0, 4000, 1, 6).selectExpr(key_expr, "id")
    int_keys_df = unusual_spark.range(0, 4000, 3).selectExpr("int(id) AS key")
    lookup_df = int_keys_df.selectExpr("key", "explode(array(1, 2)) AS copy")
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    plain_df = df.join(lookup_df, "key", how)
    assert_same_rows(collect_rows(salted_df), collect_rows(plain_df))


def test_lookup_broadcast_depends_on_uncompressed_size(spark):
    lookup_df = spark.range(20_000).selectExpr(
        "id AS key", "repeat('x', 1000) AS label"
    )
    assert stage_with_size(lookup_df)[1] > 20_000 * 1000
    for df, is_small in ((lookup_df, False), (lookup_df.filter("key < 10"), True)):
        plan = join_lookup(
            spark.range(9).toDF("key"), df, ["key"], "left"
        )._jdf.queryExecution()
        assert ("Broadcast" in plan.executedPlan().toString()) == is_small


def test_expensive_input_is_materialized_for_large_lookup(unusual_spark):
    df = unusual_spark.range(900).groupBy(F.expr("id % 30 AS key")).count()
    lookup_df = unusual_spark.range(20).toDF("key")
    joined_df = join_lookup(df, lookup_df, ["key"], costly_rows=True)
    assert "Aggregate" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(collect_rows(joined_df), [(key, 30) for key in range(20)])


def test_large_lookup_join_spreads_hot_key_across_partitions(unusual_spark):
    df = unusual_spark.range(0, 9000, 1, 12).selectExpr("if(id % 10 = 0, id, 1) AS key")
    joined_df = join_lookup(df, unusual_spark.range(9000).toDF("key"), ["key"])
    partition_sizes = Counter(
        collect_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert sum(partition_sizes.values()) == 9000
    assert max(partition_sizes.values()) < 6000


@pytest.mark.parametrize(
    ("min_baskets", "block_size", "baskets_per_salt"),
    [(3, 99, 99), (3, 6, 99), (2, 4, 5), (1, 6, 9), (5, 6, 12)],
)
def test_pairs_are_exact_with_blocking_and_salting(
    spark, min_baskets, block_size, baskets_per_salt
):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 30, 20, 20, 9, 7] + [1, 3, 5, 6] * 15
    ]
    pairs_df = frequent_pairs(
        create_basket_items(spark, baskets), min_baskets, block_size, baskets_per_salt
    )
    support = Counter(item for items in baskets for item in items)
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in reference_frequent_itemsets(baskets, 2, min_baskets)
    ]
    assert_same_rows(collect_rows(pairs_df), expected)


def test_oversized_baskets_do_not_cause_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr(
        "int(-1 - id % 2) AS basket", "int(id div 2) AS item"
    )
    items_df = stage(
        large_df.union(create_basket_items(spark, [[1, 2], [1, 2, 3], [4, 10**6]]))
    )
    expected = [(1, 2, 4, 4, 4), (1, 3, 3, 4, 3), (2, 3, 3, 4, 3)]
    assert_same_rows(collect_rows(frequent_pairs(items_df, 3)), expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    baskets = [range(14)] * 2 + [
        rng.sample(range(16), rng.randint(1, 8)) for _ in range(60)
    ]
    expected = [
        row
        for size in (2, 3, 4)
        for row in reference_frequent_itemsets(baskets, size, 4)
    ]
    assert_same_rows(
        collect_rows(frequent_itemsets(create_basket_items(spark, baskets), 4, 4)),
        expected,
    )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(500, n) for n in range(501, 600)]
        + [(901, 900)]
    )
    members = {}
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    for node, component in collect_rows(components_df):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(200)],
        [*range(500, 600)],
        [900, 901],
    ]


def test_hub_edges_are_spread_across_partitions(unusual_spark, monkeypatch):
    edges_df = unusual_spark.range(1, 9000, 1, 12).selectExpr("0L AS a", "id AS b")
    edge_counts = []

    def join_lookup_spy(df, lookup_df, keys, **kwargs):
        flagged_df = join_lookup(df, lookup_df, keys, **kwargs).selectExpr(
            "node = 0 AS is_hub"
        )
        rows = collect_rows(flagged_df.selectExpr("is_hub", "spark_partition_id()"))
        edge_counts.extend(
            Counter(partition for is_hub, partition in rows if is_hub).values()
        )
        raise InterruptedError

    monkeypatch.setattr("tillbook.operators.graph.join_lookup", join_lookup_spy)
    with pytest.raises(InterruptedError):
        connected_components(edges_df)
    assert sum(edge_counts) == 8999 and len(edge_counts) > 1


def assert_matches_page_rank(actual: list[tuple], edges: list[tuple]) -> None:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    degrees = zip(nodes, (weights > 0).sum(axis=0), weights.sum(axis=0), strict=True)
    assert [row[:3] for row in sorted(actual)] == list(degrees)
    assert [row[3] for row in sorted(actual)] == pytest.approx(list(scores), rel=5e-4)


def test_page_rank_of_hub_chain_and_disconnected_pair(spark):
    hub = [(0, n, 1000) for n in range(1, 40)]
    chain = [(n, n + 1, 3) for n in range(39, 44)]
    edges = [*hub, *chain, (90, 91, 3)]
    edges_df = spark.createDataFrame(edges, "a int, b int, weight int")
    assert_matches_page_rank(collect_rows(page_rank(edges_df, links_per_salt=7)), edges)
    with pytest.raises(ConvergenceError):
        page_rank(edges_df, max_steps=1)


def test_product_centrality_matches_page_rank_of_co_purchase_graph(spark, small_dir):
    edges = [
        row[:3] for row in connect(small_dir).execute(PRODUCT_PAIRS_SQL).fetchall()
    ]
    assert_matches_page_rank(collect_rows(product_centrality(spark, small_dir)), edges)


@pytest.mark.parametrize("count", [1, 3, 7, 60_000])
def test_approximate_tiles_break_ties_and_match_ntile_within_tolerance(spark, count):
    df = spark.range(count).selectExpr(
        f"id + {2**62} AS id",
        "if(id % 10 = 0, id % 7, 1) AS tied",
        "hash(id) / 100 AS spread",
    )
    tile_exprs = approximate_tiles(df, ["tied", "spread"], "id", 5)
    for column, tile_expr in tile_exprs.items():
        ranked_df = df.selectExpr(
            column, "id", tile_expr, f"ntile(5) OVER (ORDER BY {column}, id)"
        )
        _, _, actual, expected = zip(*sorted(collect_rows(ranked_df)), strict=True)
        assert list(actual) == sorted(actual)
        assert (
            sum(a != b for a, b in zip(actual, expected, strict=True)) <= count // 1000
        )
