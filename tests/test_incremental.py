"""Test that randomly split, replayed and interrupted incremental loads match a full rebuild."""

import random

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.interrupting import stopped_before_publishing
from tests.samples import Line, generate_edge_case_tables, create_input_df
from tillbook.errors import MissingOutputError
from tillbook.incremental.dimensions import CustomerUpsert, ProductUpsert
from tillbook.incremental.marts import CohortRefresh, MonthlyRefresh
from tillbook.queries import incremental

TABLES = generate_edge_case_tables()


def split_in_half(spark, table_name: str) -> list:
    rows = random.Random(6).sample(TABLES[table_name], len(TABLES[table_name]))
    return [create_input_df(spark, rows[start::2], table_name) for start in (0, 1)]


def make_sale_in_month(month: int) -> Line:
    return Line(invoice_date=Line().invoice_date.replace(month=month))


def create_feed_batch(spark, line: Line):
    return create_input_df(spark, [(1, line.invoice_date, *line)], "invoice_feed")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (MonthlyRefresh, incremental.INCREMENTAL_MONTHLY_REFRESH_SQL),
        (CohortRefresh, incremental.INCREMENTAL_COHORT_REFRESH_SQL),
        (CustomerUpsert, incremental.UPSERT_DIM_CUSTOMER_SQL),
        (ProductUpsert, incremental.UPSERT_DIM_PRODUCT_SQL),
    ],
    ids=["monthly", "cohorts", "customers", "products"],
)
def test_refresh_handles_restart_replay_and_compaction(
    spark, awkward_dir, tmp_path, job, statement
):
    ledger_df, (first_batch_df, second_batch_df) = create_input_df(
        spark, TABLES["invoice_lines"]
    ), split_in_half(spark, "invoice_feed")
    refresh = job(spark, str(tmp_path))
    refresh.open(ledger_df)
    with stopped_before_publishing(refresh.table.versions):
        refresh.apply(first_batch_df)

    resumed = job(spark, str(tmp_path))
    resumed.open(ledger_df)
    for table in vars(resumed).values():
        if hasattr(table, "max_parts"):
            table.max_parts = 1
    for batch_df in (second_batch_df, first_batch_df, second_batch_df):
        resumed.apply(batch_df)
    assert_matches_sql(resumed.result(), statement, awkward_dir)


def test_incremental_load_writes_only_affected_months(spark, tmp_path):
    refresh = MonthlyRefresh(spark, str(tmp_path))
    with pytest.raises(MissingOutputError):
        refresh.apply(create_feed_batch(spark, make_sale_in_month(2)))
    refresh.open(
        create_input_df(
            spark, [make_sale_in_month(1), make_sale_in_month(2), make_sale_in_month(3)]
        )
    )
    refresh.apply(create_feed_batch(spark, make_sale_in_month(2)))
    (row,) = spark.read.parquet(refresh.table.versions.current("mart")).collect()
    assert (row.month.month, row.revenue, row.orders) == (2, 20.0, 1)


def test_late_arriving_sale_reassigns_customer_and_removes_empty_cohort(
    spark, tmp_path
):
    refresh = CohortRefresh(spark, str(tmp_path))
    refresh.open(create_input_df(spark, [make_sale_in_month(3), make_sale_in_month(4)]))
    refresh.apply(create_feed_batch(spark, make_sale_in_month(1)))
    actual = [
        (row[0].month, row[2], row[-1])
        for row in sorted(collect_rows(refresh.result()))
    ]
    assert actual == [(1, 0, None), (1, 2, None), (1, 3, None)]
