"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Oversized nodes are split by a random hyperplane, and vectors near the plane go to both children.
The planes pass through the origin, so the probability of separating two vectors depends only on
their angle: 4.5% per level at a cosine similarity of 0.93, for any data distribution. With the
default forest, such a pair shares a leaf with probability at least 94%, rising with similarity.

Large duplicate groups are handled in linear time. Exact duplicates are indexed only once. Vectors
within half the threshold angle of an oversized leaf's centroid are all linked, by the triangle
inequality, so they are counted as a clique and compared only with vectors outside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.errors import SettingError
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.llm.batches import Columns, to_padded_matrix, map_batches, slice_batch
from tillbook.llm.characters import mix64
from tillbook.llm.linking import find_component_representatives, spanning_edges, tiles
from tillbook.operators.joins import join_lookup
from tillbook.storage.scratch import stage

MIN_COSINE = 0.93

_PLANES = 4096
_COMPONENTS_AT_ONCE = 250_000
# A node retaining more than this fraction after a pass is a dense cluster and is not split again.
_STALLED = 0.75


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the random-projection forest.

    Attributes:
        trees: number of independent trees.
        leaf_size: nodes with more vectors are split; also bounds the comparison block size.
        spill: fraction of a node's vectors assigned to both children.
        max_depth: maximum tree depth; oversized leaves are still compared exhaustively, in tiles.
        seed: random seed for the hyperplanes.
    """

    trees: int = 10
    leaf_size: int = 512
    spill: float = 0.1
    max_depth: int = 30
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or self.leaf_size < 2 or not 0 <= self.spill <= 0.5:
            raise SettingError(
                "A forest needs a tree, leaves of 2 and a spill from 0 to 0.5."
            )


DEFAULT_FOREST = ForestConfig()


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    forest: ForestConfig = DEFAULT_FOREST,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine
    similarity is at least ``min_cosine``. The smallest id identifies a component and is the one
    kept. Rows are never linked if the label is null, or if the vector is null, zero or has a null
    or non-finite element. Duplicate rows count as separate vectors and link to each other. Rows
    with a null id are never kept.
    """
    if not -1 < min_cosine < 1:
        raise SettingError(
            "The cosine at which vectors link must lie between -1 and 1."
        )
    rows = with_columns(
        vectors.selectExpr("vec_id", "label", "embedding AS vector"),
        norm="aggregate(vector, 0D, (norm, x) -> hypot(norm, x))",
    )
    content_hash = (
        "concat(hex(xxhash64(0, label, vector)), '.', hex(xxhash64(1, label, vector)))"
    )
    is_valid = "label IS NOT NULL AND norm > 0 AND norm < double('Infinity')"
    rows = with_columns(rows, key=f"if({is_valid}, {content_hash}, NULL)")
    first_aggs = {name: f"first({name})" for name in ("label", "vector", "norm")}
    by_key = rows.filter("key IS NOT NULL").groupBy("key")
    points = stage(
        by_key.agg(*named(first="min(vec_id)", copies="count(*)", **first_aggs))
    )

    leaves = _build_forest(points, forest)
    cliques = _find_cliques(
        points, leaves.filter(f"size > {forest.leaf_size}"), min_cosine
    )
    placed = leaves.groupBy("key").agg(*named(leaves="collect_list(node)"))
    placed = stage(points.join(placed, "key").join(cliques, "key", "left"))
    matches = stage(
        map_batches(
            tiles(
                _leaf_members(placed), forest.leaf_size, partial(_with_vectors, placed)
            ),
            partial(_verify_candidates, min_cosine),
            "key string, links bigint, partner string",
        )
    )

    edges = union_all(
        [
            matches.selectExpr("key AS a", "partner AS b"),
            placed.selectExpr("key AS a", "clique_key AS b"),
        ]
    )
    representatives = find_component_representatives(
        points, stage(edges.filter("a != b").distinct())
    )
    link_counts = placed.join(
        matches.groupBy("key").agg(*named(links="sum(links)")), "key", "left"
    )
    groups = link_counts.join(representatives, "key", "left").select(
        "key",
        *named(
            n_links="coalesce(links, 0) + coalesce(clique_size, copies) - 1",
            leader="coalesce(leader, first)",
        ),
    )
    duplicates = groups.filter("n_links > 0")
    assignments = join_lookup(rows.select("vec_id", "key"), duplicates, ["key"], "left")
    return assignments.select(
        "vec_id",
        *named(
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(leader, vec_id)",
            kept="(vec_id = coalesce(leader, vec_id)) IS TRUE",
        ),
    )


def _build_forest(points: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return one row per leaf assignment: point ``key``, leaf ``node`` and leaf ``size``.

    Each pass counts the points in every pending node and splits it by as many levels as its size
    requires. Nodes left oversized by skewed splits are handled in the next pass.
    """
    root_id_fn = f"tree -> xxhash64(label, size(vector), tree, {forest.seed})"
    members = points.select(
        "key",
        *named(
            node=f"explode(transform(sequence(1, {forest.trees}), {root_id_fn}))",
            depth="0",
            parent_size="CAST(NULL AS BIGINT)",
        ),
    )
    should_split = (
        f"size > {forest.leaf_size} AND (size > {_STALLED} * parent_size) IS NOT TRUE"
    )
    levels_needed = (
        f"int(ceil(log({2 / (1 + forest.spill)}, size / {forest.leaf_size / 4})))"
    )
    levels = (
        f"if({should_split}, least({levels_needed}, {forest.max_depth} - depth), 0)"
    )
    leaves = []
    while True:
        nodes = members.groupBy("node", "depth", "parent_size").agg(
            *named(size="count(*)")
        )
        nodes = with_columns(nodes, levels=levels)
        members = stage(join_lookup(members.select("key", "node"), nodes, ["node"]))
        leaves.append(members.filter("levels = 0").select("key", "node", "size"))
        to_split = members.filter("levels > 0")
        if to_split.isEmpty():
            return union_all(leaves)
        members = stage(
            map_batches(
                to_split.join(points.select("key", "vector", "norm"), "key"),
                partial(_descend_trees, forest),
                "key string, node bigint, depth int, parent_size bigint",
            )
        )


def _descend_trees(forest: ForestConfig, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Route each row down from its node. A node's id determines its hyperplane and child ids."""
    margin = NormalDist().inv_cdf(0.5 + forest.spill / 2)
    for chunk in slice_batch(batch, batch["vector"], _COMPONENTS_AT_ONCE):
        unit_vectors = _unit_vectors(chunk)
        planes = _random_hyperplanes(forest.seed, unit_vectors.shape[1])
        levels = chunk["levels"].to_numpy()
        row_idx = np.arange(chunk.num_rows)
        node_ids = chunk["node"].to_numpy().view(np.uint64)
        for level in range(1, levels.max() + 1):
            projection = np.einsum(
                "ij,ij->i", unit_vectors[row_idx], planes[node_ids % _PLANES]
            )
            left = projection <= margin
            right = projection > -margin
            row_idx = np.concatenate([row_idx[left], row_idx[right]])
            node_ids = mix64(np.concatenate([node_ids[left] + 1, node_ids[right] + 2]))
            is_done = levels[row_idx] == level
            yield {
                "key": chunk["key"].take(row_idx[is_done]),
                "node": node_ids[is_done].view(np.int64),
                "depth": chunk["depth"].to_numpy()[row_idx[is_done]] + level,
                "parent_size": chunk["size"].take(row_idx[is_done]),
            }
            row_idx = row_idx[~is_done]
            node_ids = node_ids[~is_done]


@lru_cache(maxsize=1)
def _random_hyperplanes(seed: int, width: int) -> np.ndarray:
    """Sample Gaussian normals one dimension at a time, so padding does not affect projections."""
    return np.random.default_rng(seed).standard_normal((width, _PLANES)).T.copy()


def _unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return to_padded_matrix(rows["vector"]) / rows["norm"].to_numpy()[:, None]


def _find_cliques(
    points: DataFrame, oversized_leaves: DataFrame, min_cosine: float
) -> DataFrame:
    """Return points near an oversized leaf's centroid, with their clique's minimum key and size."""
    members = oversized_leaves.join(points, "key")
    sums = members.selectExpr(
        "node", "posexplode(transform(vector, x -> x / norm)) AS (at, x)"
    )
    sums = sums.groupBy("node", "at").agg(*named(x="sum(x)"))
    centroids = sums.groupBy("node").agg(
        *named(centre="sort_array(collect_list((at, x))).x", length="sqrt(sum(x * x))")
    )
    dot = "aggregate(zip_with(vector, centre, (x, y) -> x / norm * y), 0D, (a, b) -> a + b)"
    cos_half_angle = sqrt((1 + min_cosine) / 2) + 1e-9
    nearby = join_lookup(members, centroids, ["node"]).filter(
        f"{dot} > {cos_half_angle!r}D * length"
    )
    assigned = stage(
        nearby.groupBy("key", "copies").agg(*named(node="max((size, node)).node"))
    )
    cliques = assigned.groupBy("node").agg(
        *named(clique_key="min(key)", clique_size="sum(copies)")
    )
    return join_lookup(assigned, cliques, ["node"]).select(
        "key", "clique_key", "clique_size"
    )


def _leaf_members(placed: DataFrame) -> DataFrame:
    """List each leaf's members, marking its largest clique ``passive`` to skip pairs within it."""
    members = placed.selectExpr("key", "clique_key", "explode(leaves) AS bucket")
    cliques = (
        members.filter("clique_key IS NOT NULL").groupBy("bucket", "clique_key").count()
    )
    largest = cliques.groupBy("bucket").agg(
        *named(largest="max((count, clique_key)).clique_key")
    )
    return join_lookup(members, largest, ["bucket"], "left").select(
        "bucket", "key", *named(passive="(clique_key = largest) IS TRUE")
    )


def _with_vectors(placed: DataFrame, members: DataFrame) -> DataFrame:
    """Add the ``_verify_candidates`` payload. Each vector is shuffled once, then replicated."""
    return with_columns(
        members.join(placed, "key"),
        payload="(key, copies, vector, norm, xxhash64(coalesce(clique_key, key)) AS clique, "
        "filter(leaves, leaf -> leaf < bucket) AS earlier)",
    )


def _verify_candidates(min_cosine: float, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compare each tile's vectors and yield a link count and one partner per matched member.

    A pair that shares several leaves is counted only in the one with the smallest id. Pairs within
    the same clique are skipped.
    """
    for left, right in zip(batch["these"], batch["those"], strict=True):
        blocks = [left.values, right.values] if right.is_valid else [left.values]
        members = pa.RecordBatch.from_struct_array(pa.concat_arrays(blocks))
        rows = slice(len(blocks[0]))
        columns = slice(members.num_rows - len(blocks[-1]), None)
        unit_vectors = _unit_vectors(members)
        clique_ids = members["clique"].to_numpy()
        adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
        adjacency &= clique_ids[rows, None] != clique_ids[columns]
        if not adjacency.any():
            continue
        earlier_leaves = _shared_leaves(members["earlier"])
        adjacency &= earlier_leaves[rows] @ earlier_leaves[columns].T == 0

        copies = members["copies"].to_numpy()
        links = np.zeros(members.num_rows, np.int64)
        links[columns] = copies[rows] @ adjacency
        links[rows] = adjacency @ copies[columns]
        partners = np.arange(members.num_rows)
        non_roots, roots = spanning_edges(adjacency, not right.is_valid)
        partners[non_roots] = roots
        matched = np.flatnonzero(links)
        keys = members["key"]
        yield {
            "key": keys.take(matched),
            "links": links[matched],
            "partner": keys.take(partners[matched]),
        }


def _shared_leaves(leaves: pa.ListArray) -> np.ndarray:
    """Build a member-by-leaf incidence matrix for the leaves that have multiple members."""
    member_idx = leaves.value_parent_indices().to_numpy()
    _, leaf, counts = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    incidence = np.zeros((len(leaves), is_shared.sum()), np.float32)
    incidence[
        member_idx[is_shared[leaf]], (is_shared.cumsum() - 1)[leaf[is_shared[leaf]]]
    ] = 1
    return incidence
