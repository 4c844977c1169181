"""Tests that task count scales with input, task size is bounded and row copies are not shuffled."""

import re
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows, collect_rows
from tests.test_plans import final_plan
from tillbook.analyses.audits import invoice_integrity_audit
from tillbook.analyses.baskets import basket_items, product_pairs
from tillbook.analyses.trends import sales_cube
from tillbook.learning import anomalies, demand
from tillbook.learning.recommendations import product_recommendations
from tillbook.marts.sales import product_performance
from tillbook.model.cleaning import clean_lines
from tillbook.model.star import product_labels
from tillbook.operators import cooccurrence, graph, partitioning
from tillbook.plans.channels import channel_performance
from tillbook.storage.scratch import stage

LINES, INVOICES, TASKS = 1200, 300, 20


@pytest.fixture(scope="module")
def lines(spark) -> DataFrame:
    """Synthetic sales lines with four distinct products per invoice."""
    source = spark.range(0, LINES, 1, 1).selectExpr(
        "string(id div 4) AS invoice_no",
        "string(100 + id % 37) AS stock_code",
        "'Mug' AS description",
        "1 + id % 5 AS quantity",
        "timestamp_ntz '2024-01-01' + make_dt_interval(int(id div 4)) AS invoice_date",
        "1 + id / 7 AS unit_price",
        "id div 4 % 90 AS customer_id",
        "'France' AS country",
    )
    return clean_lines(stage(source))


@pytest.fixture
def most_tasks(spark, monkeypatch) -> Callable[[Callable[[], DataFrame], int], int]:
    """Return a function that runs a job and reports the maximum task count across its stages.

    ``ROWS_PER_TASK`` is patched so that ``row_count`` rows fill ``TASKS`` tasks.
    """
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_job(job: Callable[[], DataFrame], row_count: int) -> int:
        monkeypatch.setattr(partitioning, "ROWS_PER_TASK", row_count // TASKS)
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            job().collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = (
            tracker.getStageInfo(sid) for job_info in jobs for sid in job_info.stageIds
        )
        return max(stage_info.numTasks for stage_info in stages if stage_info)

    return run_job


def capture_staged_plans(module, monkeypatch) -> list[str]:
    """Patch ``module.stage`` and return a list that collects each staged DataFrame's plan."""
    plans = []
    monkeypatch.setattr(
        module, "stage", lambda df: plans.append(final_plan(df)) or stage(df)
    )
    return plans


def test_task_count_scales_with_rows_and_unknown_size_uses_session_default(spark):
    per_task = partitioning.ROWS_PER_TASK
    assert [partitioning.task_count(spark, n) for n in (0, 9, 9000 * per_task)] == [
        1,
        1,
        9000,
    ]
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    assert partitioning.spread(unknown_size_df, ["id"]).rdd.getNumPartitions() == 8


def test_recommendation_scoring_has_bounded_task_size(lines, most_tasks):
    assert most_tasks(lambda: product_recommendations(lines), 2 * LINES) >= TASKS


def test_sales_cube_task_count_accounts_for_row_expansion(lines, most_tasks):
    assert most_tasks(lambda: sales_cube(lines), 8 * INVOICES) >= TASKS


def test_demand_forecast_explodes_origins_after_last_shuffle(lines, monkeypatch):
    plans = capture_staged_plans(demand, monkeypatch)
    demand.product_demand_forecast(lines)
    plan_after_explode, _ = plans[0].split("Generate explode")
    assert "Exchange" not in plan_after_explode


def test_page_rank_iteration_shuffles_partial_sums_but_not_edges(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 2)
    plans = capture_staged_plans(graph, monkeypatch)
    graph.page_rank(spark.range(1, 40).selectExpr("0L AS a", "id AS b", "3 AS weight"))
    iteration_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert iteration_plans
    for plan in iteration_plans:
        assert plan.count("partial_sum") == 1
        assert (
            "Exchange"
            not in re.search(r"(?s)Join \[neighbour.*?InMemoryTableScan", plan)[0]
        )


def test_basket_deduplication_has_bounded_task_size(lines, most_tasks):
    assert (
        most_tasks(lambda: basket_items(lines), partitioning.estimated_rows(lines))
        >= TASKS
    )


def test_product_pairs_task_count_scales_with_pair_count(spark, most_tasks):
    items = stage(
        spark.range(0, 300, 1, 1).selectExpr("id % 3 AS basket", "id div 3 AS item")
    )
    assert most_tasks(lambda: product_pairs(items), 100 * 99 // 2) >= TASKS


def test_skewed_pairs_are_keyed_by_less_frequent_item(spark, monkeypatch):
    item_expr = "explode(array(0, 1, 2 + id % 20)) AS item"
    items = stage(spark.range(0, 60, 1, 1).selectExpr("id AS basket", item_expr))
    original_count = cooccurrence._count
    partner_counts = []

    def spy_on_count(stripes: DataFrame, *sizes: int) -> DataFrame:
        counts = (
            stripes.selectExpr("item", "explode(partners)")
            .distinct()
            .groupBy("item")
            .count()
        )
        partner_counts.extend(row["count"] for row in counts.collect())
        return original_count(stripes, *sizes)

    monkeypatch.setattr(cooccurrence, "_count", spy_on_count)
    assert product_pairs(items).count() == 41
    assert max(partner_counts) == 2


def test_only_oversized_invoices_are_split_for_scoring(
    unusual_spark, lines, monkeypatch
):
    lines = stage(lines, unusual_spark)
    plans = capture_staged_plans(anomalies, monkeypatch)
    expected = collect_rows(anomalies.unusual_invoices(lines))
    monkeypatch.setattr(anomalies, "_HUGE_INVOICE_LINES", 3)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", LINES)
    assert_same_rows(collect_rows(anomalies.unusual_invoices(lines)), expected)
    assert ["Exchange" in plan.split("partial_max_by")[0] for plan in plans] == [
        False,
        True,
    ]


def test_product_performance_has_bounded_task_size(lines, most_tasks):
    row_count = partitioning.estimated_rows(lines)
    assert (
        most_tasks(lambda: product_performance(lines, product_labels(lines)), row_count)
        >= TASKS
    )


def test_duplicate_line_detection_has_bounded_task_size(lines, most_tasks):
    row_count = partitioning.estimated_rows(lines)
    assert most_tasks(lambda: invoice_integrity_audit(lines), row_count) >= TASKS


def test_channel_performance_has_bounded_task_size(lines, most_tasks):
    df = lines.selectExpr("*", "'ledger' AS channel")
    row_count = partitioning.estimated_rows(lines)
    assert most_tasks(lambda: channel_performance(df), row_count) >= TASKS
