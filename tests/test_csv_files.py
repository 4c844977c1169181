"""Test multi-partition CSV reads against Python's csv module. Malformed records are synthetic."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import EDGE_CASE_STRINGS, BOM
from tillbook.errors import SourceColumnsError
from tillbook.sources.lines import RAGGED_RECORD_ERROR, read_lines, read_source


@pytest.fixture(scope="module")
def splitting_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    return session


def test_single_line_records_are_read_in_parallel_without_shuffle(
    splitting_spark, tmp_path
):
    records = "".join(f'{i},"a, ""b""",9" pot\n' for i in range(500))
    (tmp_path / "lines.csv").write_text(f"n,quoted,stray\n{records}")
    lines_df = read_lines(splitting_spark, str(tmp_path), "csv")
    assert "Exchange" not in lines_df._jdf.queryExecution().executedPlan().toString()
    assert len(set(collect_rows(lines_df.selectExpr("spark_partition_id()")))) > 3
    assert_same_rows(
        collect_rows(lines_df), [(str(i), 'a, "b"', '9" pot') for i in range(500)]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_across_input_splits(
    splitting_spark, tmp_path, ending
):
    rng = random.Random(len(ending))
    field_values = [
        *EDGE_CASE_STRINGS[:-1],
        "\n",
        '\n"\n\n","\n',
        "1,2,3\n4,5,6",
        "\na,b,c\n",
    ]
    rows = [(str(i), *rng.choices(field_values, k=2)) for i in range(300)]
    rows[100:100] = [("long", EDGE_CASE_STRINGS[-1], "no quotes\n" * 600)]
    for file_index in (0, 1):
        with open(
            tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            file.write(BOM)
            csv.writer(file, lineterminator=ending).writerows(
                [("a", "b", "c"), (), *rows[file_index::2]]
            )
    lines_df = read_lines(splitting_spark, str(tmp_path), "csv")
    assert lines_df.columns == ["a", "b", "c"]
    assert_same_rows(
        collect_rows(lines_df), [[value or None for value in row] for row in rows]
    )


def test_records_with_wrong_field_count_are_rejected_or_raise(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("a,b\n1,2\n1,200,7\n3\n")
    valid_df, rejected_df = read_source(spark, str(tmp_path), "csv")
    assert collect_rows(valid_df) == [("1", "2")]
    expected = [("3 fields, not 2", "1,200,7"), ("1 fields, not 2", "3")]
    assert_same_rows(collect_rows(rejected_df.drop("file")), expected)
    with pytest.raises(PySparkException, match=RAGGED_RECORD_ERROR):
        read_lines(spark, str(tmp_path), "csv").count()


def test_missing_or_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "0.csv").write_text("\n")
    with pytest.raises(SourceColumnsError, match="no header"):
        read_lines(spark, str(tmp_path), "csv")
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SourceColumnsError, match="doesn't have the header"):
        read_lines(spark, str(tmp_path), "csv")
