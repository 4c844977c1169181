"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own permutation of the lookup table's slots, and the shards claim their next free
slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). Slot counts therefore differ by at
most one, and adding or removing a shard moves few documents between the other shards.
"""

from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingError
from tillbook.functions.expressions import with_columns

TABLE_SIZE = 65_537
# Caps the size of the broadcast table, which holds two 4-byte integers per slot.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(
    shards: Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard assigned to each slot. The order of ``shards`` does not affect the result."""
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise SettingError(f"The table size must be a prime up to {MAX_TABLE_SIZE}.")
    if not 1 <= len(set(shards)) == len(shards) <= table_size:
        raise SettingError(f"Name from 1 to {table_size} shards, each once.")

    permutations = [
        (shard, _slot_permutation(shard, table_size)) for shard in sorted(shards)
    ]
    table = [None] * table_size
    for shard, permutation in islice(cycle(permutations), table_size):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The slot is the signed XXH64 (seed 42) of the key as a string, modulo the table size, so any
    reader can locate a document. Equal keys share a shard, and a null key is treated as an empty
    string. Keep the table size fixed when the shards change; about 100 slots per shard is enough.
    """
    table = pa.table(
        [range(table_size), build_lookup_table(shards, table_size)], ["slot", "shard"]
    )
    lookup_df = docs.sparkSession.createDataFrame(table, "slot int, shard int")
    slot_expr = f"CAST(pmod(xxhash64(coalesce(CAST({key} AS STRING), '')), {table_size}) AS INT)"
    slotted_df = with_columns(docs, slot=slot_expr).drop("shard")
    return slotted_df.join(F.broadcast(lookup_df), "slot").select(
        slotted_df["*"], "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new path, and return the data read back from it.

    A shard that is too large for one task, e.g. because of a hot key, is split across several.
    """
    sharded_df.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. With a prime size, any stride covers all."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    return (slot % table_size for slot in count(offset, stride % (table_size - 1) + 1))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, isqrt(number) + 1))
