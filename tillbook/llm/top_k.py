"""Exact top-k inner-product search that locates each query's k-th score with global histograms.

Query blocks are paired with candidate blocks in tiles, so neither side is broadcast or collected,
and a tile's score matrix stays local to its task. Each pass sums the per-tile histograms and
narrows every query's range to the bin containing its k-th score. A final pass keeps the scores at
or above that threshold.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingError
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.llm.batches import Columns, to_padded_matrix, map_groups
from tillbook.operators.ranking import top_per_group
from tillbook.storage.scratch import stage

_SCORE_SENTINEL = -(2**62)
_MAX_SCORE = 2**60
_MAX_EXACT_DOUBLE_INT = 2**53
_QUERY_BATCH_SIZE = 128


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    bins: int = 2048,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Each component x is quantised to floor(``scale`` * x), and shorter vectors are zero-padded. Ties
    go to the smaller ``vec_id``, and a query never matches its own id. Rows with a null id, a null
    vector, or a null or non-finite component are ignored. Rows are deduplicated by id, keeping the
    smallest vector. Raises ``SettingError`` if scores could exceed 2^60.
    """
    if k < 1 or bins < 2:
        raise SettingError("A search needs k of at least 1, and at least 2 bins.")
    candidates, candidate_count, max_candidate_norm = _quantise_vectors(vectors, scale)
    quantised_queries, query_count, max_query_norm = _quantise_vectors(queries, scale)
    # By the Cauchy-Schwarz inequality, this bounds every score and each of its partial sums.
    score_bound = ceil(max_candidate_norm * max_query_norm * (1 + 1e-9))
    if score_bound > _MAX_SCORE:
        raise SettingError(
            f"At scale {scale} the scores could overflow; choose a smaller one."
        )
    block_counts = [
        max(1, ceil(num_rows / block_size))
        for num_rows in (query_count, candidate_count)
    ]
    number_type = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64

    def scan_tiles(
        ranges_df: DataFrame, compute: Callable[..., Columns], schema: str
    ) -> DataFrame:
        tiles_df = _build_tiles(
            quantised_queries.join(ranges_df, "id"), candidates, *block_counts
        )
        score_fn = partial(_score_tile, compute, number_type)
        return map_groups(tiles_df, ["query_block", "block"], score_fn, schema)

    ranges_df = quantised_queries.select(
        "id", *named(low=f"{-score_bound}L", wanted=f"{k}L")
    )
    for width in _bin_widths(2 * score_bound + 1, bins):
        counts_df = scan_tiles(
            ranges_df,
            partial(_build_histograms, bins, width),
            "id bigint, bin int, held bigint",
        )
        ranges_df = stage(_narrow_score_ranges(ranges_df, counts_df, width))

    matches_df = scan_tiles(
        ranges_df,
        partial(_select_top_candidates, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked_df = top_per_group(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _quantise_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, float]:
    """Return the valid rows as ``id`` and integer ``vector``, with their count and maximum norm."""
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    quantise_expr = f"transform(embedding, x -> floor(least(greatest({scale} * double(x), -9e18), 9e18)))"
    by_id = valid_df.groupBy(*named(id="CAST(vec_id AS BIGINT)"))
    quantised_df = stage(by_id.agg(*named(vector=f"min({quantise_expr})")))
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return (
        quantised_df,
        *quantised_df.selectExpr("count(*)", f"coalesce(max({norm_expr}), 0D)").first(),
    )


def _bin_widths(range_size: int, bins: int) -> list[int]:
    """Return the bin width for each pass, from the widest down to 1."""
    widths = [1]
    while widths[-1] * bins < range_size:
        widths.append(widths[-1] * bins)
    return widths[::-1]


def _build_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    num_query_blocks: int,
    num_candidate_blocks: int,
) -> DataFrame:
    def hash_block_expr(num_blocks: int) -> str:
        return f"CAST(pmod(xxhash64(id), {num_blocks}) AS INT)"

    def all_blocks_expr(num_blocks: int) -> str:
        return f"explode(sequence(0, {num_blocks - 1}))"

    queries = with_columns(
        queries,
        query_block=hash_block_expr(num_query_blocks),
        block=all_blocks_expr(num_candidate_blocks),
    )
    candidates = with_columns(
        candidates,
        query_block=all_blocks_expr(num_query_blocks),
        block=hash_block_expr(num_candidate_blocks),
    )
    return union_all(
        [
            with_columns(queries, is_query="true"),
            with_columns(candidates, is_query="false"),
        ]
    )


def _score_tile(
    compute: Callable[..., Columns], number_type: type, tile: pa.RecordBatch
) -> Iterator[Columns]:
    """Call ``compute`` with each query batch, the sorted candidate ids and their score matrix."""
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    ids = candidates["id"].to_numpy()
    candidate_matrix = to_padded_matrix(candidates["vector"]).astype(number_type)
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_matrix = to_padded_matrix(query_batch["vector"])[
            :, : candidate_matrix.shape[1]
        ].astype(number_type)
        scores = (query_matrix @ candidate_matrix[:, : query_matrix.shape[1]].T).astype(
            np.int64
        )
        scores[query_batch["id"].to_numpy()[:, None] == ids] = _SCORE_SENTINEL
        yield compute(query_batch, ids, scores)


def _build_histograms(
    bins: int, width: int, queries: pa.RecordBatch, _: np.ndarray, scores: np.ndarray
) -> Columns:
    """Return the non-empty bins in each query's range, except those too low for its k-th score."""
    bin_indices = ((scores - queries["low"].to_numpy()[:, None]) // width).clip(
        -1, bins
    )
    bin_indices += np.arange(len(scores))[:, None] * (bins + 2) + 1
    counts = np.bincount(bin_indices.ravel(), minlength=len(scores) * (bins + 2))
    counts = counts.reshape(-1, bins + 2)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < queries["wanted"].to_numpy()[:, None])
    )
    return {
        "id": queries["id"].take(query_idx),
        "bin": bin_idx,
        "held": counts[query_idx, bin_idx],
    }


def _narrow_score_ranges(
    ranges_df: DataFrame, counts_df: DataFrame, width: int
) -> DataFrame:
    """Find the bin containing each query's k-th score and the number of results needed from it."""
    histogram_df = (
        counts_df.groupBy("id", "bin")
        .agg(*named(held="sum(held)"))
        .join(ranges_df, "id")
    )
    count_above_expr = "sum(held) OVER (PARTITION BY id ORDER BY bin DESC) - held"
    top_bins_df = with_columns(histogram_df, above=count_above_expr).filter(
        "above < wanted"
    )
    return top_bins_df.groupBy("id").agg(
        *named(low=f"min(low + bin * {width}L)", wanted="min(wanted - above)")
    )


def _select_top_candidates(
    k: int, queries: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> Columns:
    """Select the candidates above the k-th score, plus at most the first k that tie with it."""
    kth_scores = queries["low"].to_numpy()[:, None]
    ties = scores == kth_scores
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_scores) | (ties & (ties.cumsum(axis=1) <= k))
    )
    return {
        "query_id": queries["id"].take(query_idx),
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
