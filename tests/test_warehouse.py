"""Tests for building, rebuilding, querying and exporting the warehouse."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import EDGE_CASE_STRINGS, Line, create_input_df
from tillbook.errors import MissingOutputError, SourceColumnsError
from tillbook.marts.quality import CHECKS
from tillbook.plans import reports, warehouse
from tillbook.plans.model import Model
from tillbook.schemas import MART_SCHEMAS, TABLE_SCHEMAS, column_names, column_types
from tillbook.sources.exports import export_marts, read_mart
from tillbook.storage.versions import VersionStore

PRODUCTS = "product_performance"


def current_files(spark, path, pattern: str) -> list[Path]:
    return sorted(Path(VersionStore(spark, str(path)).current("output")).glob(pattern))


def current_document(spark, path) -> dict:
    return json.loads(
        "".join(file.read_text() for file in current_files(spark, path, "*.json"))
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Warehouse root after a build with a report, a single-line rebuild and a failed build."""
    root_dir = str(tmp_path_factory.mktemp("warehouse"))
    lines = [Line("8", "2"), Line("C9", quantity=-1)]
    first_build = warehouse.build_warehouse(create_input_df(spark, lines), root_dir)
    reports.write_report_bundle(spark, first_build.exports, first_build.report)
    warehouse.build_warehouse(
        create_input_df(spark, [Line(description=None)]), root_dir
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "write_metrics", lambda *args: 1 / 0)
        warehouse.build_warehouse(
            create_input_df(spark, [Line(), Line("2", "20002")]), root_dir
        )
    return root_dir


def test_rebuild_replaces_all_tables_and_exports(spark, root):
    counts = {
        row[0]: row[2]
        for row in collect_rows(warehouse.Warehouse(spark, root).inventory())
    }
    assert counts == dict.fromkeys(TABLE_SCHEMAS, 1) | {"data_quality": 8}
    exported = read_mart(spark, warehouse.Warehouse(spark, root).exports, PRODUCTS)
    assert collect_rows(exported) == [("10001", None, 1, 10.0, 1, 1)]


def test_stale_report_from_previous_build_is_not_served(spark, root):
    with pytest.raises(MissingOutputError, match="report bundle"):
        reports.read_report_bundle(spark, warehouse.Warehouse(spark, root).report)


def test_latest_successful_build_is_published_at_stable_paths(root):
    exports = Path(root, "exports")
    assert json.loads((exports / "metrics.json").read_text())["revenue"] == 10.0
    assert {
        manifest.parent.name for manifest in exports.glob("*/manifest")
    } == MART_SCHEMAS.keys()
    (file,) = (exports / PRODUCTS / "manifest").read_text().splitlines()
    assert Path(file).read_text().splitlines()[1:] == ["10001,,1,10.00,1,1"]


def test_first_build_is_listed_as_superseded(spark, root):
    build_dirs = map(Path, warehouse.list_superseded_builds(spark, root))
    superseded = [
        (path.parent.name, int(path.name.split("-")[0])) for path in build_dirs
    ]
    assert superseded == [("builds", 0)]


def test_stored_tables_match_declared_schemas(spark, root):
    folders = [
        path
        for path in current_files(spark, f"{root}/builds", "tables/*")
        if path.is_dir()
    ]
    assert {folder.name for folder in folders} == TABLE_SCHEMAS.keys()
    for folder in folders:
        assert dict(spark.read.parquet(str(folder)).dtypes) == column_types(
            TABLE_SCHEMAS[folder.name]
        )


def test_metrics_are_single_json_document_with_nulls_preserved(spark, root):
    document = current_document(spark, warehouse.Warehouse(spark, root).metrics)
    assert list(document) == [
        *column_names(MART_SCHEMAS["kpi_summary"]),
        "data_quality",
    ]
    assert (document["revenue"], document["return_value"]) == (10.0, None)
    assert document["start_date"] == "2024-01-05"
    assert list(document["data_quality"]) == CHECKS


def test_report_bundle_is_typed_json(spark, root, tmp_path):
    reports.write_report_bundle(
        spark, warehouse.Warehouse(spark, root).exports, str(tmp_path)
    )
    bundle = current_document(spark, tmp_path)
    assert tuple(bundle) == reports.REPORT_SECTIONS
    assert bundle["products"] == [
        column_names(MART_SCHEMAS[PRODUCTS]),
        ["10001", None, 1, 10.0, 1, 1],
    ]
    assert bundle["cohorts"][1] == ["2024-01-01", 1.0, *[None] * 12]


def test_dashboard_horizon_is_configurable(spark, root):
    cells = reports.dashboard_datasets(
        spark, warehouse.Warehouse(spark, root).exports, horizon=2
    )
    retention_columns = [
        row.column_name for row in cells.filter("panel = 'retention'").collect()
    ]
    assert sorted(retention_columns) == ["month_0", "month_1", "month_2"]


def test_sql_scopes_table_names_to_query_and_is_read_only(spark, root):
    build = warehouse.Warehouse(spark, root)
    result = build.sql(
        "WITH c AS (SELECT * FROM DIM_COUNTRY) SELECT '{x}', count(*) FROM c;"
    )
    assert collect_rows(result) == [("{x}", 1)]
    checks = build.sql("SELECT check_name FROM data_quality ORDER BY 1 DESC -- by name")
    assert [name for (name,) in checks.collect()] == sorted(CHECKS, reverse=True)
    assert not spark.catalog.tableExists("dim_country")
    with pytest.raises(ParseException):
        build.sql("INSERT INTO dim_country VALUES (2, 'France', 'International')")


def test_fact_surrogate_keys_are_contiguous_despite_extra_source_data(spark, tmp_path):
    lines = [Line(None), Line("1"), Line(invoice_date=None), Line("2"), Line("2")]
    source = create_input_df(spark, lines).selectExpr(
        "*", "'till 4' AS _metadata", "7 AS _file"
    )
    tables = ["raw_transactions", "fact_transactions"]
    fact = collect_rows(
        warehouse.publish_tables(source, str(tmp_path), tables).table(
            "fact_transactions"
        )
    )
    assert sorted(row[0] for row in fact) == [1, 2, 3]
    assert sorted(row[1] for row in fact) == ["1", "2", "2"]


def test_build_counts_duplicate_null_and_excluded_lines(unusual_spark, tmp_path):
    lines = [Line(), Line(), Line(*[None] * 8), Line("C2", None, unit_price=0.0)]
    lines += [
        Line(invoice_date=None, country="Peru"),
        Line(customer_id=None, country=None),
    ]
    source = create_input_df(unusual_spark, lines).selectExpr(
        "*", "'till 4' AS _metadata", "7 AS _file"
    )
    build = warehouse.build_warehouse(source, str(tmp_path))
    counts = dict(collect_rows(build.table("data_quality")))
    assert [counts[check] for check in CHECKS] == [6, 2, 1, 1, 1, 4, 0, 1]
    countries = sorted(row[:2] for row in collect_rows(build.table("dim_country")))
    assert countries == [(1, "Peru"), (2, "United Kingdom")]
    assert collect_rows(build.table("kpi_summary"))[0][:6] == (30.0, 1, 1, 30.0, 3, 0.0)


def test_failed_build_preserves_last_successful_build(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    tables = ["dim_date", "monthly_performance"]
    warehouse.publish_tables(create_input_df(spark, [Line()]), root, tables)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillbook.marts.sales.months_from_orders", lambda orders: 1 / 0)
        warehouse.publish_tables(create_input_df(spark, []), root, tables)
    assert warehouse.Warehouse(spark, root).table("dim_date").count() == 1
    assert (
        warehouse.publish_tables(create_input_df(spark, []), root, tables)
        .table("dim_date")
        .count()
        == 0
    )


def test_errors_identify_missing_columns_and_outputs(spark, tmp_path):
    root = str(tmp_path)
    source = create_input_df(spark, [Line()])
    with pytest.raises(SourceColumnsError, match="country"):
        warehouse.build_warehouse(source.drop("country"), root)
    with pytest.raises(MissingOutputError, match="warehouse"):
        reports.headline_findings(spark, root)
    with pytest.raises(MissingOutputError, match="dim_product"):
        warehouse.publish_tables(source, root, ["dim_date"]).sql(
            "SELECT * FROM dim_product"
        )
    with pytest.raises(MissingOutputError, match="kpi_summary"):
        read_mart(spark, root, "kpi_summary")
    export_marts(Model(source).tables(["kpi_summary"]), root)
    with pytest.raises(MissingOutputError, match="rfm_segments"):
        reports.dashboard_datasets(spark, root)


def test_exports_are_sorted_standard_csv_and_round_trip(unusual_spark, tmp_path):
    texts = [text and text.strip() for text in EDGE_CASE_STRINGS]
    rows = [
        (f"00{n} ", text, n, 123456789012.25 - n, 1, 0) for n, text in enumerate(texts)
    ]
    mart = unusual_spark.createDataFrame(rows[::-1], MART_SCHEMAS[PRODUCTS])
    export_marts({PRODUCTS: mart}, str(tmp_path))
    assert_same_rows(
        collect_rows(read_mart(unusual_spark, str(tmp_path), PRODUCTS)), rows
    )

    files, records = current_files(unusual_spark, tmp_path, f"{PRODUCTS}/*.csv"), []
    assert len(files) > 1
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == mart.columns
        records += data_rows
    assert [record[:2] for record in records] == [
        [row[0], row[1] or ""] for row in rows
    ]
    assert '\n000 ,,0,123456789012.25,1,0\n001 ,"",1,' in files[0].read_text(
        encoding="utf-8"
    )
