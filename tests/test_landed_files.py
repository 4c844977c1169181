"""Test landed file ingestion against Python's parsers. All files are synthetic, some malformed."""

from datetime import datetime

import pytest

from tests import plain_python
from tests.comparing import assert_same_rows, connect, collect_rows
from tests.samples import create_input_df
from tillbook.functions.text import normalize_column_name
from tillbook.plans.model import Model
from tillbook.queries import ingestion
from tillbook.schemas import LINE_COLUMNS, TYPED_LINE_SCHEMA
from tillbook.sources import landed

HEADER = ",".join(landed.JSON_KEYS)
RECORD = "1,10001,Mug,2,2024-01-05,1.5,7,France"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_landed_files(data_dir: str, *formats: str) -> list[tuple]:
    cursor = connect(data_dir).execute(
        "SELECT file_id, file_format, body FROM invoice_files"
    )
    return [file for file in cursor.fetchall() if file[1] in formats]


def parse(spark, file_format: str, *bodies: str):
    files = [
        (i, "name", file_format, datetime(2024, 1, 1), body)
        for i, body in enumerate(bodies)
    ]
    return landed.parse_files(create_input_df(spark, files, "invoice_files"))


def test_header_mappings(spark, data_dir):
    expected = [
        (
            file_id,
            position,
            name,
            normalize_column_name(name),
            normalize_column_name(name) in LINE_COLUMNS,
        )
        for file_id, _, body in read_landed_files(data_dir, "csv")
        for header in plain_python.csv_rows(body)[:1]
        for position, name in enumerate(header, 1)
    ]
    assert_same_rows(
        collect_rows(ingestion.normalize_headers(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("query", "file_format"),
    [(ingestion.ingest_csv_files, "csv"), (ingestion.ingest_json_files, "jsonl")],
)
def test_accepted_lines_match_reference_parser(spark, data_dir, query, file_format):
    expected = [
        (file_id, *line)
        for file_id, *file in read_landed_files(data_dir, file_format)
        for line in plain_python.parse_file(*file).lines
    ]
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


def test_build_report_matches_marts_built_from_accepted_lines(spark, awkward_dir):
    parsed_files = [
        plain_python.parse_file(*file[1:])
        for file in read_landed_files(awkward_dir, "csv", "jsonl")
    ]
    lines = [line for file in parsed_files for line in file.lines]
    model = Model(spark.createDataFrame(lines, TYPED_LINE_SCHEMA))
    expected = model.table("kpi_summary").first().asDict()
    expected |= dict(collect_rows(model.table("data_quality")))
    expected["rejected_files"] = sum(file.rejected_whole for file in parsed_files)
    expected["rejected_records"] = sum(file.rejected_records for file in parsed_files)
    report_df = ingestion.build_from_landed_files(spark, awkward_dir)
    assert [row.asDict() for row in report_df.collect()] == [expected]


def test_quarantine_contains_rejected_input_and_reason(spark, tmp_path):
    invalid_header = HEADER.replace(",Country", ",Customer ID")
    parsed_df = parse(
        spark, "csv", "", f"{invalid_header}\n{RECORD}", f"{HEADER}\n{RECORD}\n1,2"
    )
    stored_df = landed.store_parsed(parsed_df, str(tmp_path))
    expected = [
        (0, None, "rejected_file", "no header", None),
        (
            1,
            None,
            "rejected_file",
            "missing or repeated columns: customer_id, country",
            invalid_header,
        ),
        (2, 2, "rejected_record", "2 fields, not 8", "1,2"),
    ]
    assert_same_rows(collect_rows(landed.quarantine(stored_df)), expected)
    assert landed.get_accepted_lines(stored_df).count() == 1


def test_preserves_extra_columns(spark):
    (row,) = parse(
        spark, "csv", f'VATCode,{HEADER},Note,Note\nS,{RECORD},"a,b",'
    ).collect()
    assert row.extra_columns == [("vat_code", "S"), ("note", "a,b"), ("note", None)]


def test_parses_long_fields_unescaped_quotes_and_carriage_returns(spark):
    long_text = 'a"b,\n' * 200_000 + "c"
    quoted = '"' + long_text.replace('"', '""') + '"'
    cases = {quoted: long_text, '9" pot': '9" pot', "a\rb": "a\rb"}
    body = "\n".join([HEADER, *(RECORD.replace("Mug", text) for text in cases)])
    parsed_df = parse(spark, "csv", body).orderBy("record_no")
    assert [row.description for row in parsed_df.collect()] == list(cases.values())


@pytest.mark.parametrize(
    ("file_format", "header", "record"),
    [("csv", HEADER, RECORD), ("jsonl", "", '{"InvoiceNo": 1, "StockCode": 10001}')],
    ids=["csv", "jsonl"],
)
def test_large_file_is_parsed_across_multiple_partitions(
    spark, file_format, header, record
):
    parsed_df = parse(spark, file_format, "\n".join([header, *[record] * 40_000]))
    partition_ids_df = landed.get_accepted_lines(parsed_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 15_000


def test_json_numbers_preserve_original_formatting(spark):
    line = r'{"Till":[1, {"a": -2}], "Description":"\" 3, ", "StockCode":1.50, "InvoiceNo": 1E2 }'
    (row,) = parse(spark, "jsonl", line).collect()
    assert (row.invoice_id, row.product_id, row.description) == ("1E2", "1.50", '" 3,')


def test_requires_exactly_one_valid_json_object_per_line(spark):
    valid = ["{}", ' {"invoiceno": 1}\r', '{"Country": "a", "Country": "b"}']
    invalid = [
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{},{}",
        "{} x",
        "{}]",
        "{},",
        "{1: 2}",
        "{'a': 1}",
    ]
    invalid += ['{"a": 01}', '{"a": 1.}', '{"a": NaN}', '{"a": 1,}']
    invalid += ['{"InvoiceNo": 1, "a": [1', '{"a":', '{"Country": "a\t}']
    invalid += [
        '{"InvoiceNo": 1, "Till": {"lane": 3}',
        '{"Country": "a\tb"}',
        '{"InvoiceNo": 1}}',
    ]
    parsed_df = parse(spark, "jsonl", "\n".join(valid + invalid))
    assert sorted(
        row.rejected_text for row in landed.quarantine(parsed_df).collect()
    ) == sorted(invalid)
    accepted_df = landed.get_accepted_lines(parsed_df).select("invoice_id", "country")
    assert_same_rows(
        collect_rows(accepted_df), [(None, None), (None, None), (None, "b")]
    )
