"""Test the physical plan properties that determine whether a job scales to large data."""

import re

import pytest
from pyspark.sql import functions as F

from tillbook.marts import quality, sales
from tillbook.model import star
from tillbook.model.lines import order_summary
from tillbook.plans.model import ORDER_SUMMARY_DEPENDENTS, ORDER_SUMMARY, RAW, Model
from tillbook.plans.warehouse import publish_tables
from tillbook.queries.catalog import catalog
from tillbook.queries.inputs import load_cleaned_lines, ledger
from tillbook.storage.scratch import stage
from tillbook.storage.tables import KeyedTable

SALE_COLUMNS = {"invoice_no", "quantity", "invoice_date", "unit_price"}


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"parquet \[(.*?)\]", plan)
    ]


@pytest.fixture(scope="module")
def large_data_spark(spark):
    """Return a session with auto-broadcast disabled and an 8 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("kpi_summary", [SALE_COLUMNS | {"customer_id"}]),
        ("cohort_retention", [SALE_COLUMNS | {"customer_id"}]),
        ("monthly_returns", [SALE_COLUMNS]),
        ("dim_date", [{"invoice_date"}]),
    ],
)
def test_ledger_is_scanned_once_with_column_pruning(spark, small_dir, name, scans):
    assert scanned_columns(final_plan(catalog()[name].run(spark, small_dir))) == scans


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (star.dim_product, 1),
        (lambda raw_df: star.fact_transactions(raw_df, is_stored=True), 3),
        (
            lambda raw_df: sales.product_performance(
                raw_df, star.product_labels(raw_df)
            ),
            2,
        ),
    ],
    ids=["products", "fact", "product mart with its labels"],
)
def test_job_scans_input_expected_number_of_times(spark, small_dir, job, passes):
    raw_df = load_cleaned_lines(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    job(raw_df.filter(count_rows_udf("quantity"))).collect()
    assert passes - 1 < rows_read.value / raw_df.count() <= passes


def test_order_summary_dependents_do_not_need_raw_transactions(spark, small_dir):
    model = Model(ledger(spark, small_dir))
    model.stored[ORDER_SUMMARY] = stage(model.table(ORDER_SUMMARY))
    model.stored[RAW] = model.table(RAW).filter("false")
    assert all(
        df.first()[0] is not None
        for df in model.tables(ORDER_SUMMARY_DEPENDENTS).values()
    )


def test_build_quality_checks_scan_fact_once_and_skip_raw_transactions(
    spark, small_dir, tmp_path, monkeypatch
):
    scans, data_quality = [], quality.data_quality

    def data_quality_spy(*tables):
        scans.extend(scanned_columns(final_plan(checks_df := data_quality(*tables))))
        return checks_df

    monkeypatch.setattr(quality, "data_quality", data_quality_spy)
    table_names = [
        RAW,
        "fact_transactions",
        "dim_customer",
        "dim_product",
        "data_quality",
    ]
    publish_tables(ledger(spark, small_dir), str(tmp_path), table_names)
    key_columns = [{"customer_id", "product_id"}, {"customer_id"}, {"product_id"}]
    assert scans == [set(quality.SOURCE_CHECKS), *key_columns]


def test_build_kpis_do_not_reaggregate_order_summary(spark, small_dir):
    model = Model(ledger(spark, small_dir))
    from_lines_df = model.table("kpi_summary")
    model.stored[ORDER_SUMMARY] = stage(model.table(ORDER_SUMMARY))
    from_orders_df = model.table("kpi_summary")
    assert final_plan(from_orders_df).count("Exchange hashpartitioning") == 1
    assert from_orders_df.collect() == from_lines_df.collect()


def test_build_sums_typical_amounts_as_integers(spark, small_dir):
    df = stage(load_cleaned_lines(spark, small_dir))
    for result_df in (
        order_summary(df),
        sales.product_performance(df, star.product_labels(df)),
    ):
        assert re.search(r"partial_sum\(.* div 1000000\)", final_plan(result_df))


def test_fact_does_not_broadcast_file_lookup_above_threshold(unusual_spark, small_dir):
    plan = final_plan(catalog()["fact_transactions"].run(unusual_spark, small_dir))
    assert "Join [_file" in plan and "BroadcastHashJoin [_file" not in plan


def test_fact_and_merchandise_filters_are_pushed_down(large_data_spark, small_dir):
    plan = final_plan(
        catalog()["product_return_rates"].run(large_data_spark, small_dir)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert "IsNotNull(invoice_date)" in pushed_filters
    assert "GreaterThanOrEqual(stock_code,0)" in pushed_filters


@pytest.mark.parametrize(
    "name", ["raw_transactions", "line_measures", "normalize_headers"]
)
def test_cleaning_does_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in final_plan(catalog()[name].run(spark, small_dir))


def test_merge_on_read_uses_skew_join_for_hot_key(large_data_spark, tmp_path):
    df = large_data_spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id < 99, id, -1) AS key", "id"
    )
    table = KeyedTable(
        large_data_spark, str(tmp_path), "key bigint, id bigint", ["key"]
    )
    table.merge(df, 0)
    table.merge(df.filter("key = 5"), 1)
    assert "skew=true" in final_plan(table.read())
