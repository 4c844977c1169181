"""Tests for warehouse loads and channel consolidation."""

import json
from datetime import date, datetime

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, generate_edge_case_tables, create_input_df, write_tables
from tillbook.plans.channels import channel_performance, consolidate_channels
from tillbook.plans.warehouse import build_warehouse, publish_tables
from tillbook.queries.incremental import merge_invoice_revisions
from tillbook.sources.landed import JSON_KEYS

FEBRUARY = datetime(2024, 2, 9)
MARCH = datetime(2024, 3, 9)


def test_deduplicates_deliveries_and_attributes_each_customer_to_one_channel(
    spark, tmp_path
):
    ledger_df = create_input_df(spark, [Line(), Line("C2", quantity=-1), Line(None)])
    message = (1, MARCH, *Line("4", invoice_date=MARCH, customer_id=2))
    records = [
        "1,7,Jug,0.5,2024-01-05 10:00,4,1,X",
        "5,7,Jug,1,2024-02-09,3,2,X",
        "made-up,damage",
    ]
    body = "\n".join([",".join(JSON_KEYS), *records])
    files_df = create_input_df(
        spark,
        [(file_id, "a", "csv", MARCH, body) for file_id in (1, 2)],
        "invoice_files",
    )
    feed_and_sheet_dfs = create_input_df(
        spark, [message] * 2, "invoice_feed"
    ), create_input_df(spark, [], "invoice_sheet_rows")
    for _ in range(2):
        consolidated_df = consolidate_channels(
            ledger_df, *feed_and_sheet_dfs, files_df, str(tmp_path)
        )
    expected = [
        ("ledger", 4, 3, 20.0, 2, 2, 10.0, 10.0, 2, 1),
        ("sheet", 0, 0, None, 0, 0, None, None, 0, 0),
        ("files", 2, 2, 5.0, 2, 2, 2.5, None, 2, 1),
        ("all", 6, 5, 25.0, 3, 2, 8.33, 10.0, 2, 2),
    ]
    assert_same_rows(collect_rows(channel_performance(consolidated_df)), expected)
    assert list(tmp_path.glob("*/landed/*/outcome=rejected_record/*.parquet"))
