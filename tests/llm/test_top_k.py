"""Compare top-k search with brute-force and SQL references."""

import math
import random

import duckdb
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import embeddings
from tillbook.errors import SettingError
from tillbook.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tillbook.llm.top_k import top_k


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            scaled = [math.floor(1024 * x) for x in vector]
            quantized[vec_id] = min(quantized.get(vec_id, scaled), scaled)
    results = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        dot_products = {
            vec_id: sum(map(int.__mul__, quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        neighbor_ids = sorted(
            quantized.keys() - {query_id},
            key=lambda vec_id: (-dot_products[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, dot_products[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        ]
    return results


def search(spark, rows: list[tuple], **kwargs) -> list[tuple]:
    vectors_df = embeddings(spark, rows)
    return collect_rows(
        top_k(vectors_df, vectors_df.filter("vec_id % 10 = 0"), **kwargs)
    )


def test_ties_and_edge_cases_match_brute_force_across_tiles(unusual_spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(4)]) for vec_id in range(-50, 150)
    ]
    rows += [(vec_id, [0.9, -0.9, 0.9, 0.9]) for vec_id in range(150, 250)]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [0.5],
        [0.1] * 6,
    ]
    rows += [(300 + 10 * i, vector) for i, vector in enumerate(edge_cases)]
    rows += [rows[0], (10, [-1.0] * 4), (None, [1.0] * 4)]
    assert_same_rows(
        search(unusual_spark, rows, bins=256, block_size=30),
        brute_force_top_k(rows, 10),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [(0, [5e5, 0.001]), (1, [5e5, 0.001]), (2, [5e5, 0.002]), (3, [-5e5, 0.0])],
    ],
    ids=["empty", "alone", "fewer than k, beyond double precision"],
)
def test_small_tables_match_brute_force(spark, rows):
    assert_same_rows(search(spark, rows, bins=2**20), brute_force_top_k(rows, 10))


def test_rejects_scores_that_would_overflow(spark):
    with pytest.raises(SettingError, match="overflow"):
        search(spark, [(0, [1e30]), (1, [1.0])])


def test_nearest_vectors_match_sql_reference(spark, small_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'"
    )
    result_df = nearest_vectors(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        collect_rows(result_df), connection.execute(NEAREST_VECTORS_SQL).fetchall()
    )
