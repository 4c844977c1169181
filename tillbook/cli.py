"""Command-line interface with one subcommand per schedulable job."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses.audits import date_format_audit
from tillbook.errors import MissingOutputError, TillbookError
from tillbook.incremental import warehouse as loads
from tillbook.incremental.dimensions import CustomerUpsert, ProductUpsert
from tillbook.incremental.marts import CohortRefresh, MonthlyRefresh
from tillbook.incremental.revisions import RevisedLedger
from tillbook.plans import channels, reports, warehouse
from tillbook.plans.analyses import ANALYSES, Setting
from tillbook.plans.model import RAW
from tillbook.queries.catalog import catalog
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import FEED_SCHEMA, LANDED_FILES_SCHEMA, REVISIONS_SCHEMA
from tillbook.session import build_session
from tillbook.sources.lines import LINE_FORMATS, read_landing_folder, read_source
from tillbook.sources.streams import read_stream
from tillbook.storage.tables import create_empty_df
from tillbook.streaming.base import StreamJob
from tillbook.streaming.buyers import LiveRfmMetrics, WinbackConversions
from tillbook.streaming.loading import FactLoad, LandedFilesLoad
from tillbook.streaming.quality import QualityChecks
from tillbook.streaming.returns import QuickReturns
from tillbook.streaming.sales import DailyMarketSales, TrendingProducts

_REFRESHES = {
    "monthly_performance": MonthlyRefresh,
    "cohort_retention": CohortRefresh,
    "dim_customer": CustomerUpsert,
    "dim_product": ProductUpsert,
}
_STREAMS = (
    "fact_load",
    "landed_files",
    "daily_market_sales",
    "rfm_metrics",
    "quality_checks",
    "trending_products",
    "quick_returns",
    "winback_conversions",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except TillbookError as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=200)
    return 0


def _rules(
    args: argparse.Namespace, defaults: TradingRules = DEFAULT_RULES
) -> TradingRules:
    """Return the default rules with command-line overrides applied."""
    overrides = {rule: getattr(args, rule) for rule in asdict(defaults)}
    return replace(
        defaults,
        **{rule: value for rule, value in overrides.items() if value is not None},
    )


def _load_build_rules(spark: SparkSession, args: argparse.Namespace) -> TradingRules:
    """Default to the build's rules, if any, so downstream jobs interpret lines consistently."""
    try:
        return _rules(args, warehouse.Warehouse(spark, args.root).rules())
    except MissingOutputError:
        return _rules(args)


def _cmd_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the tables, exports and metrics from invoice lines."""
    lines, rejected = read_source(spark, args.source, args.format)
    build = warehouse.build_warehouse(lines, args.root, _rules(args), rejected)
    quarantine_path = f"{build.folder}/quarantine/records"
    if rejected and (count := spark.read.parquet(quarantine_path).count()):
        print(
            f"tillbook: {count} ragged records were set aside in {quarantine_path}",
            file=sys.stderr,
        )
    return build.inventory()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply feed messages and revisions to all tables, exports and metrics."""

    def read_or_empty(path: str | None, schema: str) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(spark, schema)
        )

    before = warehouse.Warehouse(spark, args.root)
    after = loads.apply_load(
        before,
        read_or_empty(args.messages, FEED_SCHEMA),
        read_or_empty(args.revisions, REVISIONS_SCHEMA),
    )
    return loads.load_report(before, after).orderBy("table_name")


def _cmd_consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate the ledger, feed, spreadsheet rows and landed files, and compare the channels."""
    sources = map(
        spark.read.parquet, (args.ledger, args.feed, args.sheet_rows, args.files)
    )
    lines = channels.consolidate_channels(
        *sources, f"{args.root}/channels", _rules(args)
    )
    return channels.channel_performance(lines).orderBy("channel")


def _cmd_dates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit which date formats match a text source before building from it."""
    lines = read_source(spark, args.source, args.format).lines
    return date_format_audit(lines, _rules(args).date_formats).orderBy("format_no")


def _cmd_build_landed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from CSV and JSON Lines files with varying schemas."""
    if args.table:
        files = spark.read.parquet(args.source)
    else:
        files = read_landing_folder(spark, args.source)
    return warehouse.build_from_landed_files(files, args.root, _rules(args))


def _cmd_findings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return the five headline findings."""
    return reports.headline_findings(spark, args.root).orderBy(
        "section", "row_no", "column_name"
    )


def _cmd_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer the five standard business questions and publish the answers as CSV."""
    answers = reports.business_questions(spark, args.root, args.answers)
    return answers.orderBy("question", "row_no", "column_name")


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the executive report data as JSON in the corresponding build."""
    build = warehouse.Warehouse(spark, args.root)
    reports.write_report_bundle(spark, build.exports, build.report)
    return reports.read_report_bundle(spark, build.report).orderBy(
        "section", "row_no", "column_no"
    )


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return the dashboard datasets."""
    exports = warehouse.Warehouse(spark, args.root).exports
    datasets = reports.dashboard_datasets(spark, exports, args.horizon)
    return datasets.orderBy("panel", "label", "column_name")


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the stored tables."""
    return warehouse.Warehouse(spark, args.root).sql(args.query)


def _cmd_analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an analysis or a model on the stored tables."""
    return ANALYSES[args.name].run(
        warehouse.Warehouse(spark, args.root), **dict(args.settings)
    )


def _parse_setting(text: str) -> tuple[str, Setting]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _cmd_replaced(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders of superseded builds for a cleanup job to expire."""
    folders = warehouse.list_superseded_builds(spark, args.root)
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally refresh a copy of one table from feed messages. Each new build resets it."""
    build = warehouse.Warehouse(spark, args.root)
    root = f"{build.folder}/refreshed/{args.table}"
    rules = _rules(args, build.rules())
    refresh = _REFRESHES[args.table](spark, root, rules)
    refresh.open(build.table(RAW))
    messages = spark.read.schema(FEED_SCHEMA).parquet(args.messages).distinct()
    refresh.apply(
        messages.join(
            loads.remembered(build, loads.MESSAGES), "message_id", "left_anti"
        )
    )
    return refresh.result().orderBy(refresh.table.keys)


def _cmd_revise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply restated and voided invoices to a copy of the ledger under ROOT/revised."""
    revised = RevisedLedger(spark, f"{args.root}/revised")
    revised.open(spark.read.parquet(args.ledger))
    revised.apply(spark.read.parquet(args.revisions))
    return revised.result()


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job under ROOT/streams."""
    job = _create_stream_job(spark, args)
    stream = read_stream(
        spark,
        args.source,
        LANDED_FILES_SCHEMA if args.job == "landed_files" else FEED_SCHEMA,
    )
    job.start(stream, args.every).awaitTermination()
    return job.result()


def _create_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    def read_table(name: str) -> DataFrame:
        return warehouse.Warehouse(spark, args.root).table(name)

    root = f"{args.root}/streams/{args.job}"
    rules = _load_build_rules(spark, args)
    match args.job:
        case "fact_load":
            return FactLoad(spark, root, read_table("dim_country"), rules)
        case "landed_files":
            return LandedFilesLoad(spark, root, rules)
        case "daily_market_sales":
            return DailyMarketSales(spark, root, rules)
        case "rfm_metrics":
            return LiveRfmMetrics(spark, root, read_table(RAW), rules)
        case "quality_checks":
            return QualityChecks(
                spark,
                root,
                read_table("dim_customer"),
                read_table("dim_product"),
                rules,
            )
        case "trending_products":
            return TrendingProducts(spark, root, rules=rules)
        case "quick_returns":
            return QuickReturns(spark, root, rules)
    return WinbackConversions(
        spark, root, read_table("rfm_segments"), read_table(RAW), rules
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a catalog query on a folder of input tables, using the default rules."""
    return catalog()[args.name].run(spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail analytics on Spark."
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=200, help="rows to print"
    )
    for rule, default in asdict(DEFAULT_RULES).items():
        help_text = f"a build's default is {default!r}"
        if rule == "date_formats":
            parser.add_argument(
                "--date-format", dest=rule, action="append", help=f"repeat; {help_text}"
            )
        else:
            parser.add_argument(f"--{rule.replace('_', '-')}", help=help_text)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, first_arg: str = "root"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(first_arg, metavar=first_arg.upper())
        return subparser

    build = add_command("build", _cmd_build)
    build.add_argument("source", help="file or folder of invoice lines")
    build.add_argument("--format", choices=LINE_FORMATS, default="parquet")
    landed = add_command("build-landed", _cmd_build_landed)
    landed.add_argument("source", help="folder of *.csv and *.jsonl files")
    landed.add_argument(
        "--table", action="store_true", help="SOURCE is a Parquet table of files"
    )
    load = add_command("load", _load)
    load.add_argument("--messages", help="Parquet file or folder of feed messages")
    load.add_argument("--revisions", help="Parquet file or folder of revisions")
    consolidate = add_command("consolidate", _cmd_consolidate)
    for source in ("ledger", "feed", "sheet_rows", "files"):
        consolidate.add_argument(source, help="Parquet file or folder")
    add_command("dates", _cmd_dates, "source").add_argument(
        "--format", choices=LINE_FORMATS, default="csv"
    )
    add_command("questions", _cmd_questions).add_argument(
        "answers", help="folder to publish them in"
    )
    add_command("findings", _cmd_findings)
    add_command("report", _cmd_report)
    add_command("replaced", _cmd_replaced)
    add_command("dashboard", _cmd_dashboard).add_argument(
        "--horizon", type=int, default=6
    )
    add_command("sql", _cmd_sql).add_argument("query")
    analyze = add_command("analyze", _cmd_analyze)
    analyze.add_argument(
        "name", metavar="NAME", choices=ANALYSES, help="one of: %(choices)s"
    )
    analyze.add_argument(
        "settings", nargs="*", type=_parse_setting, help="such as n=100, backtest=false"
    )
    refresh = add_command("refresh", _cmd_refresh)
    refresh.add_argument("table", choices=_REFRESHES)
    refresh.add_argument("messages", help="Parquet file or folder of feed messages")
    revise = add_command("revise", _cmd_revise)
    revise.add_argument("ledger", help="Parquet file or folder of invoice lines")
    revise.add_argument("revisions", help="Parquet file or folder of revisions")
    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("source", help="folder in which Parquet files arrive")
    stream.add_argument(
        "--every", help="keep running, with a batch this often: '1 minute'"
    )
    add_command("query", _cmd_query, "data_dir").add_argument(
        "name", metavar="NAME", choices=catalog()
    )
    return parser
