"""End-to-end tests for the command-line interface."""

import csv
import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, arrow_table, create_raw_transactions, create_input_df
from tillbook.cli import main
from tillbook.model.cleaning import clean_lines
from tillbook.plans.model import RAW
from tillbook.plans.warehouse import Warehouse, publish_tables
from tillbook.rules import TradingRules
from tillbook.sources import landed
from tillbook.sources.lines import read_landing_folder, read_lines

LINES = [
    Line(stock_code="007", description='9" pot, two\nlines\\'),
    Line("C2", quantity=-1, customer_id=None, country="France"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a directory containing the same invoice lines in CSV and JSON Lines format."""
    folder = tmp_path_factory.mktemp("sources")
    with open(folder / "lines.csv", "w", newline="") as file:
        csv.writer(file).writerows([landed.JSON_KEYS, *LINES])
    records = (dict(zip(landed.JSON_KEYS, line, strict=True)) for line in LINES)
    (folder / "lines.jsonl").write_text(
        "\n".join(json.dumps(record, default=str) for record in records)
    )
    return folder


@pytest.fixture(scope="module")
def root(spark, folder, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("root"))
    build_args = ["build", root, f"{folder}/lines.csv", "--format", "csv"]
    assert main(["--home-country", "France", *build_args]) == 0
    return root


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args):
        assert main(["--save", f"{tmp_path}/result", *map(str, args)]) == 0
        return spark.read.parquet(f"{tmp_path}/result").collect()

    return run_cli


@pytest.fixture
def messages(tmp_path):
    path = tmp_path / "messages.parquet"
    pq.write_table(
        arrow_table("invoice_feed", [(1, datetime(2024, 2, 1), *Line("3"))] * 2), path
    )
    return path


@pytest.mark.parametrize(
    ("name", "file_format"), [("lines.csv", "csv"), ("lines.jsonl", "json")]
)
def test_csv_and_json_sources_produce_same_cleaned_lines(
    spark, folder, name, file_format
):
    cleaned_df = clean_lines(read_lines(spark, f"{folder}/{name}", file_format))
    expected_df = create_raw_transactions(spark, LINES)
    assert_same_rows(
        collect_rows(cleaned_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_reads_landing_folder_as_table_of_files(spark, folder):
    lines_df = landed.get_accepted_lines(
        landed.parse_files(read_landing_folder(spark, str(folder)))
    )
    expected = [
        row[:8] for row in collect_rows(create_raw_transactions(spark, LINES * 2))
    ]
    assert_same_rows(collect_rows(lines_df.drop("file_id")), expected)


def test_sql_command_queries_warehouse(run, root):
    query = "SELECT country FROM dim_country WHERE market_type = 'Domestic'"
    assert run("sql", root, query) == [("France",)]


@pytest.mark.parametrize(
    ("command", "rows"),
    [("findings", 21), ("report", 112), ("dashboard", 26), ("replaced", 0)],
)
def test_read_commands_return_expected_row_counts(run, root, command, rows):
    assert len(run(command, root)) == rows


def test_builds_from_landing_folder(run, folder, tmp_path):
    (report,) = run("build-landed", tmp_path, folder)
    assert (report.source_rows, report.revenue, report.rejected_files) == (4, 20.0, 0)


def test_revise_command_applies_revisions(run, awkward_dir, tmp_path):
    input_paths = (
        f"{awkward_dir}/invoice_{name}.parquet" for name in ("lines", "revisions")
    )
    assert any(
        row.revision_id is not None for row in run("revise", tmp_path, *input_paths)
    )


def test_refresh_initializes_from_published_build(run, root, messages):
    (month,) = run("refresh", root, "monthly_performance", messages)
    assert (month.revenue, month.previous_revenue) == (20.0, 10.0)


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        ("rfm_metrics", "monetary_value", [20.0]),
        ("fact_load", "country_key", [2]),
        ("quality_checks", "redelivered_rows", [1]),
        ("winback_conversions", "revenue", []),
    ],
)
def test_stream_initializes_from_published_build(
    run, root, messages, job, column, values
):
    assert [row[column] for row in run("stream", root, job, messages)] == values


def test_refresh_uses_latest_build_after_rebuild(spark, run, messages, tmp_path):
    root = f"{tmp_path}/root"
    refresh_args = ["monthly_performance", str(messages)]
    publish_tables(create_input_df(spark, [Line()]), root, [RAW])
    assert main(["refresh", root, *refresh_args]) == 0
    publish_tables(create_input_df(spark, [Line(quantity=100)]), root, [RAW])
    assert [month.revenue for month in run("refresh", root, *refresh_args)] == [1010.0]


def test_analysis_results_are_printed_in_sort_order(spark, tmp_path, capsys):
    lines = [
        Line(stock_code=f"{code}00", quantity=code * 7 % 10) for code in range(1, 10)
    ]
    publish_tables(
        create_input_df(spark, lines), str(tmp_path), ["product_performance"]
    )
    assert main(["analyze", str(tmp_path), "product_pareto"]) == 0
    printed_ids = re.findall(r"(?m)^\| *(\d+)\|", capsys.readouterr().out)
    assert printed_ids == ["700", "400", "100", "800", "500"]


def test_questions_command_exports_results_as_csv(run, root, tmp_path):
    rows = run("questions", root, tmp_path / "answers")
    assert {row.question for row in rows} >= {"revenue_growth", "early_retention"}
    (growth_csv,) = tmp_path.glob("answers/*/revenue_growth/*.csv")
    assert growth_csv.read_text().splitlines()[1] == "2024-01-01,10.0,1,10.0,"


def test_build_uses_custom_date_formats_and_quarantines_malformed_records(
    spark, run, tmp_path
):
    records = [
        "1,10001,Mug,2,5.1.2024,1.5,7,France",
        "2,10001,Mug,2,5.1.2024,1,200,7,France",
    ]
    (tmp_path / "lines.csv").write_text(
        "\n".join([",".join(landed.JSON_KEYS), *records])
    )
    run(
        "--date-format",
        "d.M.yyyy",
        "build",
        tmp_path,
        tmp_path / "lines.csv",
        "--format",
        "csv",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.rules().date_formats == ("d.M.yyyy",)
    fact_df = warehouse.sql("SELECT date_key, line_value FROM fact_transactions")
    assert collect_rows(fact_df) == [(20240105, 3.0)]
    rejected_df = spark.read.parquet(f"{warehouse.folder}/quarantine/records")
    assert collect_rows(rejected_df.drop("file")) == [("9 fields, not 8", records[1])]


def test_analysis_accepts_settings(run, root):
    (cohort,) = run("analyze", root, "retention_matrix", "horizon=1")
    assert cohort[1:] == (1.0, None)


@pytest.mark.parametrize("setting", ["size=3", "n=0.5", 'n="1 OR true"'])
def test_invalid_setting_error_lists_supported_settings(root, capsys, setting):
    assert main(["analyze", root, "top_products", setting]) == 1
    assert "{'n': 20}" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["analyze", "stream"])
def test_downstream_jobs_use_trading_rules_from_build(
    spark, run, messages, tmp_path, command
):
    root = f"{tmp_path}/root"
    source_df = create_input_df(spark, [Line(), Line(stock_code="SKU-1")])
    publish_tables(source_df, root, [RAW], TradingRules(merchandise_pattern="^SKU"))
    if command == "analyze":
        assert [
            row.product_id for row in run(command, root, "product_return_rates")
        ] == ["SKU-1"]
    else:
        assert run(command, root, "trending_products", messages) == []


def test_runs_query_by_name(run, small_dir):
    assert len(run("query", small_dir, "peak_months")) == 4


def test_missing_warehouse_reports_error_without_traceback(spark, tmp_path, capsys):
    assert main(["findings", str(tmp_path)]) == 1
    assert "No warehouse has been published" in capsys.readouterr().err
