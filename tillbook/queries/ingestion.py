"""File ingestion queries. The tests compare results with Python's built-in CSV and JSON readers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import channels, warehouse
from tillbook.queries.inputs import read_table
from tillbook.sources import landed
from tillbook.storage.scratch import scratch_folder


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed CSV file's headers to canonical column names."""
    return landed.get_header_mappings(read_table(spark, data_dir, "invoice_files"))


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed CSV files, quarantine rejects and return the accepted lines."""
    parsed_df = landed.parse_csv_files(read_table(spark, data_dir, "invoice_files"))
    return landed.get_accepted_lines(
        landed.store_parsed(parsed_df, scratch_folder(spark))
    )


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed JSON Lines files, quarantine rejects and return the accepted lines."""
    parsed_df = landed.parse_json_files(read_table(spark, data_dir, "invoice_files"))
    return landed.get_accepted_lines(
        landed.store_parsed(parsed_df, scratch_folder(spark))
    )


def build_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from landed files and return one row of metrics."""
    files = read_table(spark, data_dir, "invoice_files")
    return warehouse.build_from_landed_files(files, scratch_folder(spark))


def consolidate_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all channels in one table and report sales, acquired and shared customers for each."""
    table_names = (
        "invoice_lines",
        "invoice_feed",
        "invoice_sheet_rows",
        "invoice_files",
    )
    sources = (read_table(spark, data_dir, name) for name in table_names)
    lines = channels.consolidate_channels(*sources, scratch_folder(spark))
    return channels.channel_performance(lines)
