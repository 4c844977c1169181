"""Consolidate the sales channels into one table and compare their performance."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import round_money, total
from tillbook.marts.measures import AVERAGE_ORDER_VALUE, ORDERS, REVENUE
from tillbook.model.cleaning import clean_lines
from tillbook.model.lines import customer_sales, fact_lines
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import spread
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import STAR_SCHEMAS, column_names
from tillbook.session import run_concurrently
from tillbook.sources import landed
from tillbook.storage.scratch import scratch_scope
from tillbook.storage.versions import VersionStore

# This order breaks attribution ties when a customer's first purchases in several channels coincide.
CHANNELS = ("ledger", "sheet", "files")
ALL = "all"

_LINES_SCHEMA = f"{STAR_SCHEMAS['raw_transactions']}, channel string"


def consolidate_channels(
    ledger: DataFrame,
    feed: DataFrame,
    sheet_rows: DataFrame,
    files: DataFrame,
    root: str,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all channels' cleaned lines, partitioned by ``channel``, and return the stored table.

    The feed is appended to the ledger channel. Feed messages and redelivered files are
    deduplicated; all other duplicates are kept. The lines and the files' quarantined records are
    published as a single version that replaces the output of any previous run.
    """
    spark = ledger.sparkSession
    columns = column_names(STAR_SCHEMAS["raw_transactions"])
    with scratch_scope(), VersionStore(spark, root).publish() as version_dir:
        deliveries = files.groupBy(*named(delivery=landed.DELIVERY_HASH_EXPR))
        first_file_ids = deliveries.agg(*named(file_id="min(file_id)")).select(
            "file_id"
        )
        files = join_lookup(files, first_file_ids, ["file_id"], "left_semi")
        parsed = union_all(
            [landed.parse_files(files, rules), landed.reject_unsupported_files(files)]
        )
        accepted = landed.get_accepted_lines(
            landed.store_parsed(parsed, f"{version_dir}/landed")
        )
        sources = dict(
            zip(
                CHANNELS,
                [[feed.distinct(), ledger], [sheet_rows], [accepted]],
                strict=True,
            )
        )

        def write_channel(channel: str) -> None:
            # Write directly to the partition directory; `partitionBy` would sort each task's rows.
            cleaned = (
                clean_lines(source, rules).select(columns)
                for source in sources[channel]
            )
            union_all(cleaned).write.parquet(f"{version_dir}/lines/channel={channel}")

        run_concurrently(spark, write_channel, CHANNELS)
    return spark.read.schema(_LINES_SCHEMA).parquet(f"{version_dir}/lines")


def channel_performance(lines: DataFrame) -> DataFrame:
    """Compute sales metrics per channel and overall, including channels with no lines.

    ``shared_customers`` counts customers who also buy in another channel, and
    ``acquired_customers`` counts those whose first purchase was in this channel.
    """
    row_counts = lines.groupBy("channel").agg(*named(source_rows="count(*)"))
    orders = (
        fact_lines(lines)
        .groupBy("channel", *named(invoice_id="if(is_sale, invoice_id, NULL)"))
        .agg(
            *named(
                fact_rows="count(*)", revenue="sum(revenue)", returned="sum(returned)"
            )
        )
    )
    orders = spread(orders, ["invoice_id"])
    grouped_sales = customer_sales(lines).groupBy("customer_id", "channel")
    acquisition_order = (
        f"ORDER BY first_sale, find_in_set(channel, '{','.join(CHANNELS)}')"
    )
    customers = with_columns(
        grouped_sales.agg(*named(first_sale="min(invoice_date)")),
        is_shared="count(*) OVER (PARTITION BY customer_id) > 1",
        is_acquired=f"row_number() OVER (PARTITION BY customer_id {acquisition_order}) = 1",
    )
    all_channels = lines.sparkSession.sql(f"SELECT explode(array{CHANNELS}) AS channel")
    # Roll each customer up to the total only from their acquisition channel, to count them once.
    rollup_expr = (
        f"explode(if(is_acquired IS FALSE, array(channel), array(channel, '{ALL}')))"
    )
    return (
        with_columns(
            union_all([all_channels, row_counts, orders, customers]),
            channel=rollup_expr,
        )
        .groupBy("channel")
        .agg(
            *named(
                source_rows=total("source_rows"),
                fact_rows=total("fact_rows"),
                revenue=REVENUE,
                orders=ORDERS,
                customers="count(customer_id)",
                average_order_value=AVERAGE_ORDER_VALUE,
                return_value=round_money("sum(returned)"),
                shared_customers="count_if(is_shared)",
                acquired_customers="count_if(is_acquired)",
            )
        )
    )
