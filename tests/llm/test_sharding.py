"""Test lookup table balance and stability, and compare shard assignment with plain Python."""

from collections import Counter

import pytest
import xxhash

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows
from tillbook.errors import SettingError
from tillbook.llm.queries import SHARDS, document_shards
from tillbook.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def hash_slot(key: int | None, table_size: int) -> int:
    digest = xxhash.xxh64_digest(b"" if key is None else str(key).encode(), 42)
    return int.from_bytes(digest, "big", signed=True) % table_size


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table([5, 9, 2], 101)
    assert Counter(table) == {2: 34, 5: 34, 9: 33}
    assert table == build_lookup_table([2, 5, 9], 101)


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(range(20))
    after = build_lookup_table(range(1, 20))
    num_reassigned = sum(
        old not in (0, new) for old, new in zip(before, after, strict=True)
    )
    assert num_reassigned < 0.01 * TABLE_SIZE


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), ([1, 1], 7), ([1], 9), (range(8), 7)]
)
def test_rejects_invalid_lookup_table_settings(shards, size):
    with pytest.raises(SettingError):
        build_lookup_table(shards, size)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_writes_each_row_to_its_shard_partition(unusual_spark, tmp_path, rows):
    docs_df = documents(unusual_spark, rows).selectExpr(
        "*", "'old' AS shard", "'old' AS slot"
    )
    sharded_df = assign_shards(docs_df, range(3), table_size=101)
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )

    table = build_lookup_table(range(3), 101)
    expected = [(doc_id, text, table[hash_slot(doc_id, 101)]) for doc_id, text in rows]
    stored_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert_same_rows(
        collect_rows(stored_df.select("doc_id", "text", "shard")), expected
    )
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard=*")}
    assert partition_dirs == {f"shard={row[2]}" for row in expected}


def test_assigns_all_input_documents_to_shards(spark, small_dir):
    table = build_lookup_table(SHARDS)
    slots = {
        doc_id: hash_slot(doc_id, TABLE_SIZE)
        for doc_id in read_input_rows(small_dir, "documents")
    }
    expected = [(doc_id, slot, table[slot]) for doc_id, slot in slots.items()]
    assert_same_rows(collect_rows(document_shards(spark, small_dir)), expected)
