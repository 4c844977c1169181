"""Lookup joins that use a broadcast or a salted shuffle, depending on the lookup table's size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import SKETCH_SHARD, with_columns, named
from tillbook.session import get_broadcast_threshold, get_shuffle_partitions
from tillbook.storage.scratch import stage, stage_with_size

# A key is hot if it has at least 1 / HOT_KEY_SHARE of the rows. At most this many qualify overall.
HOT_KEY_SHARE = 1000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_size: int | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup that has few rows per key; ``how`` is inner, left, semi or anti.

    The lookup is staged and measured unless ``lookup_size`` is supplied from ``stage_with_size``.
    If it fits within the session's broadcast threshold, it is broadcast to avoid a shuffle.
    Otherwise, hot keys are salted across the shuffle partitions and only their lookup rows are
    replicated. Detecting hot keys takes an extra scan of the join keys in ``rows``; set
    ``costly_rows`` to stage ``rows`` first instead of computing it twice.
    """
    if lookup_size is None:
        lookup, lookup_size = stage_with_size(lookup)
    if lookup_size <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)

    if costly_rows:
        rows = stage(rows)
    salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = is_hot_key(rows, keys, salts)
    salted = with_columns(
        rows, _salt=f"if({is_hot}, spark_partition_id() % {salts}, 0)"
    )
    replicated = with_columns(
        lookup, _salt=f"explode(sequence(0, if({is_hot}, {salts - 1}, 0)))"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def is_hot_key(rows: DataFrame, keys: Sequence[str], salts: int) -> str:
    """Build a SQL predicate that matches the hot keys detected by a frequency sketch.

    Misclassifying a key affects only partition balance, not correctness. A key with no more rows
    than salts is never hot, because replicating its lookup rows would outweigh the benefit.
    """
    # Cast join keys so that equal values hash the same even if the lookup uses different types.
    dtypes = dict(rows.dtypes)
    typed_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    key_hash = f"xxhash64({typed_keys})"
    shards = with_columns(rows, _shard=SKETCH_SHARD).groupBy("_shard")
    sketches = shards.agg(
        *named(rows="count(*)", leaders=f"approx_top_k({key_hash}, {HOT_KEY_SHARE})")
    )
    hot_keys = (
        sketches.selectExpr("rows", "inline(leaders) AS (key, held)")
        .filter(f"held * {HOT_KEY_SHARE} >= rows")
        .groupBy("key")
        .agg(*named(held="sum(held)"))
        .filter(f"held > {salts}")
        .orderBy(F.desc("held"))
        .head(HOT_KEY_SHARE)
    )
    hot_hashes = ", ".join(f"{row.key}L" for row in hot_keys)
    return f"{key_hash} IN ({hot_hashes})" if hot_hashes else "false"
