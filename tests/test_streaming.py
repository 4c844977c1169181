"""Test that streaming jobs match batch results with out-of-order input and restarts."""

import random
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_python
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import Line, arrow_table, generate_edge_case_tables, create_input_df
from tillbook.plans.model import RAW, Model
from tillbook.queries import streaming
from tillbook.schemas import FEED_SCHEMA, LANDED_FILES_SCHEMA
from tillbook.sources import landed
from tillbook.sources.streams import read_stream
from tillbook.streaming.base import StreamJob
from tillbook.streaming.buyers import LiveRfmMetrics, WinbackConversions
from tillbook.streaming.loading import FactLoad, LandedFilesLoad
from tillbook.streaming.quality import QualityChecks
from tillbook.streaming.returns import QuickReturns
from tillbook.streaming.sales import DailyMarketSales, TrendingProducts

TABLES = generate_edge_case_tables()
JOBS = {
    DailyMarketSales: ([], streaming.STREAM_DAILY_MARKET_SALES_SQL),
    TrendingProducts: ([], streaming.STREAM_TRENDING_PRODUCTS_SQL),
    QuickReturns: ([], streaming.STREAM_QUICK_RETURNS_SQL),
    LiveRfmMetrics: ([RAW], streaming.STREAM_RFM_METRICS_SQL),
    QualityChecks: (
        ["dim_customer", "dim_product"],
        streaming.STREAM_QUALITY_CHECKS_SQL,
    ),
    WinbackConversions: (
        ["rfm_segments", RAW],
        streaming.STREAM_WINBACK_CONVERSIONS_SQL,
    ),
}


class StreamInputDir:
    """A streaming source directory in which each file is read as one micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str = "invoice_feed"):
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()
        schema = FEED_SCHEMA if table == "invoice_feed" else LANDED_FILES_SCHEMA
        self.stream = read_stream(spark, str(self.folder), schema, files_per_batch=1)

    def receive(self, rows: list[tuple]) -> None:
        """Write rows to a hidden file, then rename it so Spark never reads a partial file."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.table, rows), self.folder / "_arriving")
        (self.folder / "_arriving").rename(self.folder / file_name)


def run_with_restart(
    source: StreamInputDir, job_factory: Callable[[], StreamJob]
) -> StreamJob:
    """Run three micro-batches, failing the second between write and commit to force a replay."""
    rows = random.Random(7).sample(TABLES[source.table], len(TABLES[source.table]))
    source.receive(rows[0::3])
    source.receive(rows[1::3])
    failing_job = job_factory()

    def store_then_fail(batch_df, batch_id: int) -> None:
        type(failing_job).store(failing_job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    failing_job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(source.stream)
    source.receive(rows[2::3])
    restarted_job = job_factory()
    restarted_job.catch_up(source.stream)
    return restarted_job


@pytest.fixture(scope="module")
def model(unusual_spark) -> Model:
    return Model(create_input_df(unusual_spark, TABLES["invoice_lines"]))


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch(unusual_spark, model, awkward_dir, tmp_path, job):
    table_names, reference_sql = JOBS[job]
    tables = [model.table(name) for name in table_names]
    source = StreamInputDir(unusual_spark, tmp_path)
    df = run_with_restart(
        source, lambda: job(unusual_spark, str(tmp_path), *tables)
    ).result()
    assert not df.isEmpty()
    assert_matches_sql(df, reference_sql, awkward_dir)


def test_fact_keys_are_stable_across_dimension_rebuild(
    unusual_spark, model, awkward_dir, tmp_path
):
    rebuilt_df = Model(create_input_df(unusual_spark, [Line()])).table("dim_country")
    countries = iter([model.table("dim_country"), rebuilt_df])
    source = StreamInputDir(unusual_spark, tmp_path)
    job = run_with_restart(
        source, lambda: FactLoad(unusual_spark, str(tmp_path), next(countries))
    )
    assert_matches_sql(job.result(), streaming.STREAM_FACT_LOAD_SQL, awkward_dir)
    incomplete_ids = {
        row[0] for row in TABLES["invoice_feed"] if row[2] is None or row[6] is None
    }
    assert sorted(row.message_id for row in job.quarantine().collect()) == sorted(
        incomplete_ids
    )


def test_redelivered_files_are_loaded_once(unusual_spark, tmp_path):
    source = StreamInputDir(unusual_spark, tmp_path, "invoice_files")
    job = run_with_restart(
        source, lambda: LandedFilesLoad(unusual_spark, str(tmp_path))
    )

    deliveries = defaultdict(list)
    manifest = []
    lines = []
    for file_id, name, file_format, _, body in TABLES["invoice_files"]:
        deliveries[name, file_format, body].append(file_id)
    for (name, *format_and_body), ids in deliveries.items():
        accepted, rejected_count, is_file_rejected = plain_python.parse_file(
            *format_and_body
        )
        fact_count = sum(
            line[0] is not None and line[4] is not None for line in accepted
        )
        status = "rejected" if is_file_rejected else "loaded"
        manifest.append(
            (
                min(ids),
                name,
                len(ids),
                status,
                len(accepted),
                rejected_count,
                fact_count,
            )
        )
        lines += accepted
    assert_same_rows(collect_rows(job.result()), manifest)
    assert_same_rows(
        collect_rows(landed.get_accepted_lines(job.parsed.read()).drop("file_id")),
        lines,
    )
    quarantined_count = sum(row[5] + (row[3] == "rejected") for row in manifest)
    assert landed.quarantine(job.parsed.read()).count() == quarantined_count


def test_return_matches_late_arriving_sales_within_inclusive_one_week_lookback(
    spark, tmp_path
):
    returned_at = datetime(2024, 3, 7)
    week = timedelta(hours=168)
    tick = timedelta(microseconds=1)
    sale_times = [
        returned_at - week - tick,
        returned_at - week,
        returned_at,
        returned_at + tick,
    ]
    source = StreamInputDir(spark, tmp_path)
    job = QuickReturns(spark, str(tmp_path))
    source.receive([(9, returned_at, *Line("C1", invoice_date=returned_at))])
    assert job.catch_up(source.stream).isEmpty()
    source.receive(
        [(n, returned_at, *Line(invoice_date=ts)) for n, ts in enumerate(sale_times)]
    )
    assert collect_rows(job.catch_up(source.stream)) == [
        (9, 1, "10001", returned_at, 2, returned_at)
    ]


def test_output_table_is_readable_and_compacted_while_stream_runs(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path)
    job = DailyMarketSales(spark, str(tmp_path))
    job.table.max_parts = 1
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for sent in range(1, 5):
            source.receive([(sent, datetime(2024, 1, 6), *Line())])
            while job.table.versions.next_number() < sent:
                query.processAllAvailable()
            assert [(row.revenue, row.orders) for row in job.result().collect()] == [
                (10 * sent, 1)
            ]
    finally:
        query.stop()
    assert [version.number for version in job.table.versions.live()] == [2, 3]


def test_redelivered_message_is_deduplicated_without_streaming_state(spark, tmp_path):
    file_count = 6
    source = StreamInputDir(spark, tmp_path)
    for _ in range(file_count):
        source.receive([(1, datetime(2024, 1, 6), *Line())] * 500)
    job = FactLoad(
        spark,
        str(tmp_path),
        Model(create_input_df(spark, [Line()])).table("dim_country"),
    )
    query = job.start(read_stream(spark, str(source.folder), FEED_SCHEMA))
    query.awaitTermination()
    assert not query.recentProgress[0].stateOperators
    assert job.result().count() == 1


def test_future_timestamp_does_not_drop_other_messages(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path)
    job = DailyMarketSales(spark, str(tmp_path))
    first, future_dated, later = (
        (msg_id, datetime(year, 1, 6), *Line())
        for msg_id, year in enumerate([2024, 2034, 2024])
    )
    source.receive([first, future_dated])
    source.receive([later, first])
    assert [
        (row.revenue, row.orders) for row in job.catch_up(source.stream).collect()
    ] == [(30, 1)]


def test_winback_stores_orders_only_for_targeted_customers(spark, tmp_path):
    rows = [(1, 10.0, "At Risk"), (2, 10.0, "Loyal")]
    rfm_df = spark.createDataFrame(
        rows, "customer_id long, monetary_value double, segment string"
    )
    job = WinbackConversions(
        spark, str(tmp_path), rfm_df, Model(create_input_df(spark, [Line()])).table(RAW)
    )
    source = StreamInputDir(spark, tmp_path)
    day = datetime(2024, 2, 1)
    source.receive(
        [(buyer, day, *Line(invoice_date=day, customer_id=buyer)) for buyer in (1, 2)]
    )
    assert collect_rows(job.catch_up(source.stream)) == [(1, 10.0, day, 1, 10.0)]
    orders_df = spark.read.parquet(job.orders.versions.current("orders"))
    assert collect_rows(orders_df.select("customer_id")) == [(1,)]
