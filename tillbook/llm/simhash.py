"""SimHash near-duplicate detection, using the anchor points of a covering code as join keys.

Every bit string is within the covering radius of an anchor, its home anchor. Replicating a string
to all anchors within that radius plus a threshold co-locates it with every string within the
threshold, at that string's home anchor (Afrati et al., ICDT 2014). The anchors are the codewords of
a Hamming code, which has covering radius 1.

A single code over all 64 bits would need about 10,000 replicas for a distance of 3. Instead, the
fingerprint is split into enough segments that close fingerprints differ by at most one bit in one
of them, and each segment has its own code. For a distance of 3 this takes 32 replicas across 2^27
anchors. No matching pair is missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingError
from tillbook.functions.expressions import with_columns, named
from tillbook.llm.batches import TEXT_EXPR, Columns, carried, map_batches, map_texts
from tillbook.llm.linking import find_component_representatives, spanning_edges, tiles
from tillbook.operators.joins import join_lookup
from tillbook.operators.ranking import top_per_group
from tillbook.storage.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SUPPORTED_DISTANCE = 17
SEED = 42

_RESULT_COLUMNS = ("fingerprint", "component_id", "kept")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carry: Sequence[str] = ("doc_id",),
    block_size: int = 1024,
) -> DataFrame:
    """Return each document's hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is identified by its smallest id. Texts without words, including nulls, have
    fingerprint zero and are linked like any other. Every row counts as a document, even a duplicate
    row, and exactly one per component is kept: the one with the smallest id, nulls last.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise SettingError(
            f"Shingles need a word, and distances run up to {MAX_SUPPORTED_DISTANCE}."
        )
    carry_cols = carried(carry, _RESULT_COLUMNS)
    input_df = docs.select(
        *named(
            text=TEXT_EXPR,
            rank="(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)",
        ),
        *(column.alias(f"given_{i}") for i, column in enumerate(carry_cols)),
    )
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    hashed_df = map_texts(input_df, fingerprint_fn, "key bigint", input_df.columns[1:])
    # The stamp breaks ties between duplicate rows. Materialise it now so it is stable on retries.
    staged_df = stage(
        with_columns(hashed_df, rank="(rank, monotonically_increasing_id() AS stamp)")
    )

    vertices = stage(
        staged_df.groupBy("key").agg(*named(first="min(rank)", copies="count(*)"))
    )
    tiles_df = tiles(replicate_to_anchors(vertices, max_distance), block_size)
    edges = map_batches(
        tiles_df,
        partial(_find_near_duplicate_edges, max_distance),
        "a bigint, b bigint",
    )
    components_df = vertices.join(
        find_component_representatives(vertices, stage(edges.distinct())), "key", "left"
    )
    duplicates_df = components_df.filter("copies > 1 OR leader IS NOT NULL")
    joined_df = join_lookup(
        staged_df,
        duplicates_df.selectExpr("key", "coalesce(leader, first) AS leader"),
        ["key"],
        "left",
    )
    return joined_df.select(
        *(
            F.col(f"given_{i}").alias(name)
            for i, name in enumerate(docs.select(*carry_cols).columns)
        ),
        *named(
            fingerprint="lower(lpad(hex(key), 16, '0'))",
            component_id="coalesce(leader, rank).rank.doc_id",
            kept="leader IS NULL OR leader.stamp = rank.stamp",
        ),
    )


def without_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, returning the rows kept by ``simhash_groups`` with all their columns.

    Texts are shuffled once and never replicated. Among rows with the same id and text, an arbitrary
    one is kept; each task deduplicates them locally before the shuffle.
    """
    dedup_key = "concat_ws('/', doc_id, xxhash64(text))"
    keyed_df = docs.select(*named(given="struct(*)", identity=dedup_key))
    texts = keyed_df.select("identity", "given.doc_id", "given.text")
    representatives_df = simhash_groups(
        texts, shingle_words, max_distance, ["identity"]
    ).filter("kept")
    deduplicated_df = top_per_group(keyed_df, ["identity"], ["identity"], 1)
    return deduplicated_df.join(representatives_df, "identity", "left_semi").select(
        "given.*"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Return the SimHash of a UTF-8 text as little-endian bytes.

    A bit is set if it is set in more than half of the shingle hashes. Only A to Z are lower-cased,
    and words are split on ASCII whitespace only. Repeated shingles count once per occurrence, and a
    text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def replicate_to_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint ``key`` to every anchor within 2 bits of one of its segments.

    Replicas at anchors other than the home anchor are flagged ``passive``.

    With a segment's bits numbered from 1, its syndrome is the XOR of the positions of its set bits,
    and the codewords are the strings with syndrome 0. Flipping the bit at the syndrome's position
    gives the home anchor; flipping two bits whose positions XOR to the syndrome gives the others.
    """
    num_segments = max_distance // 2 + 1
    num_parity_bits = (64 // num_segments + 1).bit_length() - 1
    width = 2**num_parity_bits - 1
    parity_masks = [
        sum(1 << (bit - 1) for bit in range(1, width + 1) if bit >> parity_bit & 1)
        for parity_bit in range(num_parity_bits)
    ]

    def bit_mask_expr(bit: str) -> str:
        return f"shiftrightunsigned(shiftleft(1L, {bit}), 1)"

    replicas_df = fingerprints_df.selectExpr(
        "key", f"explode(sequence(0, {num_segments - 1})) AS part"
    )
    replicas_df = with_columns(
        replicas_df, bits=f"shiftrightunsigned(key, part * {width}) & {2**width - 1}L"
    )
    syndrome_terms = (
        f"bit_count(bits & {mask}L) % 2 * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    replicas_df = with_columns(replicas_df, syndrome=" + ".join(syndrome_terms))
    replicas_df = with_columns(replicas_df, bit=f"explode(sequence(0, {width}))")
    anchor_expr = f"bits ^ {bit_mask_expr('bit')} ^ {bit_mask_expr('bit ^ syndrome')}"
    return replicas_df.filter("bit = 0 OR bit < (bit ^ syndrome)").select(
        "key",
        *named(
            bucket=f"shiftleft(CAST(part AS BIGINT), {width}) | ({anchor_expr})",
            passive="bit > 0",
            payload="key",
        ),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> Columns:
    fingerprints = (
        fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    )
    return {"key": np.frombuffer(b"".join(fingerprints), "<i8")}


def _find_near_duplicate_edges(
    max_distance: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield spanning edges that connect the fingerprints within ``max_distance`` in each tile."""
    edges = [np.zeros((2, 0), np.int64)]
    sides = (batch[side].to_numpy(zero_copy_only=False) for side in ("these", "those"))
    for left_keys, right_keys in zip(*sides, strict=True):
        candidate_keys = left_keys if right_keys is None else right_keys
        adjacency = (
            np.bitwise_count((left_keys[:, None] ^ candidate_keys).view(np.uint64))
            <= max_distance
        )
        if adjacency.any():
            keys = np.concatenate([left_keys, candidate_keys])
            edges.append(keys[np.stack(spanning_edges(adjacency, right_keys is None))])
    yield dict(zip("ab", np.concatenate(edges, axis=1), strict=True))
