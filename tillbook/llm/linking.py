"""Cluster bucketed candidates into near-duplicate groups without materialising all pairs."""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named
from tillbook.llm.batches import Columns, map_groups
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import join_lookup
from tillbook.storage.scratch import stage


def tiles(
    members: DataFrame,
    block_size: int,
    add_payload: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Partition each bucket into tiles so that every candidate pair is compared in exactly one.

    ``members`` has the columns ``bucket``, ``key`` (unique within a bucket), ``payload`` and
    ``passive``. Passive members are not compared with each other. Each tile has two arrays,
    ``these`` and ``those``, of up to roughly ``block_size`` payloads. A null ``those`` means that
    ``these`` is compared with itself. This allows a bucket of any size to be compared exhaustively
    across as many tasks as needed.

    Attach large payloads through ``add_payload`` instead. It runs after bucket sizes are computed,
    so the replicated payloads are shuffled only once, when grouping into tiles.
    """
    sizes = members.groupBy("bucket").agg(
        *named(active="count_if(NOT passive)", size="count(*)")
    )
    block_counts = sizes.filter("active > 0 AND size > 1").select(
        "bucket",
        *named(
            active=f"ceil(active / {block_size})",
            others=f"ceil((size - active) / {block_size})",
        ),
    )
    replicated = with_columns(
        add_payload(join_lookup(members, block_counts, ["bucket"])),
        block="if(passive, active + pmod(xxhash64(key), others), pmod(xxhash64(key), active))",
        partner="explode(sequence(0L, if(passive, active, active + others) - 1))",
    )
    tile_keys = named(row="least(block, partner)", col="greatest(block, partner)")
    tile_payloads = replicated.groupBy("bucket", *tile_keys).agg(
        *named(
            these="collect_list(if(block <= partner, payload, NULL))",
            those="collect_list(if(block > partner, payload, NULL))",
        )
    )
    return tile_payloads.filter(
        "if(row = col, size(these) > 1, size(these) > 0 AND size(those) > 0)"
    ).selectExpr("bucket", "these", "if(row = col, NULL, those) AS those")


def spanning_edges(
    adjacency: np.ndarray, same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a tile's adjacency matrix to one edge from each non-root member to its component root.

    Members are indexed by row first, then by column unless ``same_block`` is true.
    """
    src, dst = np.nonzero(adjacency)
    roots = _find_roots(
        src, dst if same_block else dst + len(adjacency), sum(adjacency.shape)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return non_roots, roots[non_roots]


def find_component_representatives(
    points: DataFrame, edges: DataFrame, links_per_task: int = 250_000
) -> DataFrame:
    """Map each ``key`` in ``edges`` to its ``leader``, the minimum ``first`` in its component."""
    components = connected_components(
        edges, partial(_merge_within_partitions, links_per_task)
    )
    members = stage(
        components.toDF("key", "component").join(points.select("key", "first"), "key")
    )
    representatives = members.groupBy("component").agg(*named(leader="min(first)"))
    return join_lookup(members, representatives, ["component"]).select("key", "leader")


def _merge_within_partitions(
    links_per_task: int, links: DataFrame, seed: int
) -> DataFrame:
    """Label each node with the lowest-hash node reachable within any one partition of the edges.

    Labels propagate well beyond direct neighbours, which saves most iterations. Edges are
    hash-partitioned on both endpoints, so high-degree nodes do not cause skew.
    """
    links = links.filter("node <= neighbour")
    num_partitions = max(1, ceil(links.count() / links_per_task))
    partitioned = with_columns(
        links,
        share=f"pmod(xxhash64({seed}, node, neighbour), {num_partitions})",
        node_hash=f"xxhash64({seed}, node)",
        neighbour_hash=f"xxhash64({seed}, neighbour)",
    )
    dtype = dict(links.dtypes)["node"]
    local_roots = map_groups(
        partitioned,
        ["share"],
        _merge_local_components,
        f"node {dtype}, root {dtype}, root_hash bigint",
    )
    return local_roots.groupBy("node").agg(*named(component="min_by(root, root_hash)"))


def _merge_local_components(links: pa.RecordBatch) -> Iterator[Columns]:
    endpoints = pa.concat_arrays(
        [links["node"], links["neighbour"]]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate(
        [links["node_hash"], links["neighbour_hash"]]
    )
    hash_order = np.argsort(hashes)
    src, dst = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
    nodes = endpoints.dictionary.take(hash_order)
    roots = _find_roots(src, dst, len(hash_order))
    yield {
        "node": nodes,
        "root": nodes.take(roots),
        "root_hash": hashes[hash_order][roots],
    }


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
