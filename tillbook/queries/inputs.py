"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model.cleaning import clean_lines
from tillbook.plans.model import Model
from tillbook.plans.warehouse import Warehouse, publish_tables
from tillbook.sources.lines import read_lines
from tillbook.storage.scratch import scratch_folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source invoice lines without cleaning them."""
    return read_lines(spark, table_path(data_dir, "invoice_lines"))


def load_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ledger's invoice lines."""
    return clean_lines(ledger(spark, data_dir))


def derive_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Derive a warehouse table from the ledger without materializing it."""
    return Model(ledger(spark, data_dir)).table(name)


def stored(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Build a temporary warehouse from the ledger with only the named tables."""
    return publish_tables(ledger(spark, data_dir), scratch_folder(spark), names)
