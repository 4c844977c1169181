"""Test table versioning, incremental loads and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tillbook.errors import TillbookError
from tillbook.storage.scratch import (
    IterationScope,
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tillbook.storage.tables import AppendTable, ClusteredTable, KeyedTable

SCHEMA = "key string, value int"


def fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    dir_history = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: dir_history[-1],
        setCheckpointDir=dir_history.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_retried_load_overwrites_previous_attempt(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "value int, key string", partition_by="key"
    )
    assert table.read().isEmpty()
    for load_id, rows in [
        (0, [("a", 1)]),
        (1, [("b", 2)]),
        (1, [("c", 3), (None, 4)]),
        (2, []),
    ]:
        table.append(spark.createDataFrame(rows, SCHEMA), load_id)
    assert_same_rows(collect_rows(table.read()), [(1, "a"), (3, "c"), (4, None)])
    assert collect_rows(table.read(up_to=0)) == [(1, "a")]


def test_merge_upserts_and_deletes_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_parts=2)
    loads = [
        ([("a", 1), ("a", 1), ("b", 2), (None, 3)], []),
        ([("a", 4), ("c", 5), ("c", 6)], ["b", "c"]),
        ([(None, 7), ("b", 8)], ["a"]),
        ([("d", 9)], ["c"]),
        ([("a", 10)], [None]),
    ]
    expected, snapshots = [], []
    for load_id, (rows, deleted_keys) in enumerate(loads):
        deletes_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "key string"
        )
        table.merge(spark.createDataFrame(rows, SCHEMA), load_id, delete=deletes_df)
        expected = [
            row for row in expected if row[0] not in [*dict(rows), *deleted_keys]
        ] + rows
        snapshots.append(expected)
    for load_id, expected in enumerate(snapshots):
        assert_same_rows(collect_rows(table.read(load_id)), expected)
    assert [version.number for version in table.versions.live()] == [3, 4]


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dir = scratch_folder(spark)
    paths = (outer_dir, scoped_dir, scratch_folder(spark))
    assert [Path(urlparse(path).path).exists() for path in paths] == [True, False, True]


def test_checkpoints_and_previous_iterations_are_cleaned_up(spark):
    with scratch_scope():
        checkpoint_file, *_ = materialize(spark.range(3)).inputFiles()
    with IterationScope() as scope:
        paths = [
            checkpoint_file,
            *(scope.step(scratch_folder, spark) for _ in range(3)),
        ]
        assert [Path(urlparse(path).path).exists() for path in paths] == [
            False,
            False,
            False,
            True,
        ]
    assert not Path(urlparse(paths[-1]).path).exists()


def test_lookup_after_many_loads_scans_few_directories_and_prunes_clusters(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.expr("int(sum(value)) AS value"))

    table = ClusteredTable(
        spark, str(tmp_path), SCHEMA, "ascii(key)", sum_by_key, max_parts=8
    )
    for load_id in range(50):
        table.add(
            spark.sql(f"SELECT char({97 + load_id % 2}) AS key, 1 AS value"), load_id
        )
    actual_df = table.near(spark.sql("SELECT 'a' AS key"), 49)
    assert collect_rows(sum_by_key(actual_df)) == [("a", 25)]
    assert len({Path(file).parent for file in actual_df.inputFiles()}) <= 9
    assert (
        "EqualTo(_cluster,97)"
        in actual_df._jdf.queryExecution().executedPlan().toString()
    )


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    session = fake_session("yarn", "hdfs:///shared")
    assert (
        get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session("yarn", None))
