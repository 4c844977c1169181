"""Test embedding similarity edges and connected components against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import connected_components, embeddings, read_input_rows
from tillbook.errors import SettingError
from tillbook.llm import embedding_dedup
from tillbook.llm.batches import to_list_array
from tillbook.llm.embedding_dedup import DEFAULT_FOREST, ForestConfig, embedding_groups
from tillbook.llm.linking import tiles
from tillbook.llm.queries import embedding_duplicates

NAN, INFINITY = float("nan"), float("inf")


def rotate_to_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    noise = normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * noise


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    group_ids = [
        ids[list(group)].min()
        for group in connected_components(len(rows), np.argwhere(adjacency))
    ]
    columns = (ids, adjacency.sum(axis=1) - 1, np.array(group_ids), ids == group_ids)
    return list(zip(*(column.tolist() for column in columns), strict=True))


def test_pairs_chains_and_dense_clusters_match_brute_force(unusual_spark, monkeypatch):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((300, 32)))
    near_duplicates = rotate_to_cosine(rng, base_vectors[:100], 0.94)
    vectors = [
        *base_vectors,
        *near_duplicates,
        *(5 * rotate_to_cosine(rng, near_duplicates[:50], 0.935)),
        *rotate_to_cosine(rng, base_vectors[100:150], 0.925),
        *rotate_to_cosine(rng, base_vectors[[200] * 400], 0.995),
        *rotate_to_cosine(rng, base_vectors[[200] * 20], 0.94),
        *base_vectors[[0] * 50 + [200] * 5],
    ]
    rows = [
        (5000 - i, list(vector), int(i % 50 == 7)) for i, vector in enumerate(vectors)
    ]
    tile_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "tiles",
        lambda *args: tile_dfs.append(tiles(*args)) or tile_dfs[0],
    )
    result_df = embedding_groups(
        embeddings(unusual_spark, rows), forest=ForestConfig(leaf_size=64)
    )
    assert_same_rows(collect_rows(result_df), brute_force_groups(rows))

    (num_comparisons,) = (
        tile_dfs[0]
        .selectExpr("sum(size(these) * size(coalesce(those, these)))")
        .first()
    )
    assert num_comparisons < DEFAULT_FOREST.trees * 400**2 / 2


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_grouped(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INFINITY]]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1.0, 1.0], 1)] * 2 + [
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected += [(31, 3, 30, False)] * 2 + [(30, 3, 30, True), (None, 3, 30, False)]
    assert_same_rows(collect_rows(embedding_groups(embeddings(spark, rows))), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(embedding_groups(embeddings(spark, []))) == []


def test_recall_at_similarity_threshold_stays_high_at_max_depth():
    rng, num_pairs = np.random.default_rng(2), 500
    base_vectors = normalize(rng.standard_normal((num_pairs, 64)))
    vectors = np.concatenate([base_vectors, rotate_to_cosine(rng, base_vectors, 0.93)])
    leaves = [set() for _ in vectors]
    for tree in range(DEFAULT_FOREST.trees):
        constants = {"node": 1000 * tree, "norm": 1.0, "depth": 0, "size": 0}
        constants["levels"] = DEFAULT_FOREST.max_depth
        columns = {
            name: np.full(2 * num_pairs, value) for name, value in constants.items()
        }
        columns["key"] = np.arange(2 * num_pairs)
        columns["vector"] = to_list_array(
            vectors.ravel(), 64 * np.arange(2 * num_pairs + 1)
        )
        for batch in embedding_dedup._descend_trees(
            DEFAULT_FOREST, pa.record_batch(columns)
        ):
            for key, node in zip(batch["key"].to_pylist(), batch["node"], strict=True):
                leaves[key].add(node)
    assert (
        np.mean([bool(leaves[i] & leaves[i + num_pairs]) for i in range(num_pairs)])
        >= 0.9
    )


def test_sample_dataset_matches_brute_force(spark, small_dir):
    rows = [
        tuple(row.values()) for row in read_input_rows(small_dir, "embeddings").values()
    ]
    assert_same_rows(
        collect_rows(embedding_duplicates(spark, small_dir)), brute_force_groups(rows)
    )


def test_forest_config_rejects_spill_that_prevents_splitting():
    with pytest.raises(SettingError):
        ForestConfig(spill=1)
