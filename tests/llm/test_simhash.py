"""Compare SimHash fingerprints and their connected components with a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    read_input_rows,
    prose,
)
from tillbook.llm.linking import find_component_representatives, tiles
from tillbook.llm.queries import simhash_duplicates
from tillbook.llm.simhash import replicate_to_anchors, simhash_groups


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def assert_matches_brute_force(actual: list[tuple], rows: list[tuple]) -> None:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = connected_components(len(rows), edges)
    representatives = {
        component: min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    }
    expected = [
        (row[0], f"{fingerprints[i]:016x}", representatives[components[i]])
        for i, row in enumerate(rows)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert Counter(row[0] for row in actual if row[3]) == Counter(
        representatives.values()
    )


def test_edge_case_and_near_duplicate_groups_match_brute_force(unusual_spark):
    rng = random.Random(1)
    words = prose(rng, 300).split(" ")
    near_duplicates = []
    for step in range(120):
        words[rng.randrange(len(words))] = f"edit{step}"
        near_duplicates.append((200 - step, " ".join(words)))
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *((300 + i, "Same TEXT again") for i in range(60)),
    ]
    result_df = simhash_groups(documents(unusual_spark, rows), block_size=3)
    assert_matches_brute_force(collect_rows(result_df), rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(simhash_groups(documents(spark, []))) == []


def test_input_document_groups_match_brute_force(spark, small_dir):
    rows = [
        (doc_id, row["text"])
        for doc_id, row in read_input_rows(small_dir, "documents").items()
    ]
    assert_matches_brute_force(collect_rows(simhash_duplicates(spark, small_dir)), rows)


@pytest.mark.parametrize("distance", [1, 3, 7, 17])
def test_fingerprints_within_hamming_distance_share_active_bucket(spark, distance):
    rng = random.Random(distance)
    pairs = []
    for _ in range(500):
        fingerprint = rng.getrandbits(64)
        neighbor = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), distance)
        )
        pairs.append((fingerprint - 2**63, neighbor - 2**63))
    fingerprints_df = spark.createDataFrame(
        pa.table({"key": [key for pair in pairs for key in pair]})
    )
    buckets = defaultdict(set)
    active_buckets = defaultdict(set)
    for key, bucket, is_passive, _ in collect_rows(
        replicate_to_anchors(fingerprints_df, distance)
    ):
        buckets[key].add(bucket)
        if not is_passive:
            active_buckets[key].add(bucket)
    assert all(
        active_buckets[a] & buckets[b] and active_buckets[b] & buckets[a]
        for a, b in pairs
    )
    assert max(map(len, buckets.values())) <= 36


def test_splits_skewed_bucket_into_small_tiles_covering_each_pair_once(spark):
    members_df = spark.range(200).selectExpr(
        "0 AS bucket", "id AS key", "id AS payload"
    )
    tile_rows = tiles(members_df.selectExpr("*", "key >= 80 AS passive"), 20).collect()
    assert max(len(tile.these) + len(tile.those or []) for tile in tile_rows) < 70
    candidate_pairs = [
        sorted(pair)
        for _, left, right in tile_rows
        for pair in (
            [(a, b) for a in left for b in right] if right else combinations(left, 2)
        )
    ]
    assert_same_rows(
        candidate_pairs, [pair for pair in combinations(range(200), 2) if pair[0] < 80]
    )


def test_finds_chain_and_star_components_across_tasks(spark):
    vertices_df = spark.range(400).selectExpr("id AS key", "-id AS first")
    edges_df = (
        spark.range(398)
        .filter("id != 199")
        .selectExpr("if(id < 199, id + 1, 398) a", "id b")
    )
    expected = [(key, -199 if key < 200 else -398) for key in range(399)]
    assert_same_rows(
        collect_rows(
            find_component_representatives(vertices_df, edges_df, links_per_task=50)
        ),
        expected,
    )
