"""Multi-shuffle jobs return the same results after worker failures."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tillbook.llm.queries import nearest_vectors, packed_pieces, simhash_duplicates


@contextmanager
def losing_machines(spark: SparkSession) -> Iterator[None]:
    """Simulate, once per job, the loss of the worker that hosts all shuffle output."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, affected_jobs = Event(), set()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            if not affected_jobs.issuperset(active_jobs := tracker.getActiveJobsIds()):
                affected_jobs.update(active_jobs)
                context.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in affected_jobs
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to run again"


@pytest.mark.parametrize(
    "query", [packed_pieces, nearest_vectors, simhash_duplicates, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, unusual_spark, small_dir, query
):
    expected = collect_rows(query(spark, small_dir))
    with losing_machines(spark):
        actual = collect_rows(query(unusual_spark, small_dir))
    assert_same_rows(actual, expected)
