"""Batch readers for directories of source files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import with_columns, named
from tillbook.sources.csv_files import read_records

LINE_FORMATS = ("parquet", "orc", "csv", "json")
RAGGED_RECORD_ERROR = "TILLBOOK_RAGGED_RECORD"


class Source(NamedTuple):
    """Invoice lines and, for CSV, the ``rejected`` records (``file``, ``reason``, ``text``)."""

    lines: DataFrame
    rejected: DataFrame | None


def read_source(
    spark: SparkSession, path: str, file_format: str = "parquet", strict: bool = False
) -> Source:
    """Read invoice lines that share a schema, keeping the source column names.

    Files are read in splits. CSV and JSON values stay strings so that the cleaning step decides
    what is invalid; empty CSV fields become null. A CSV record whose field count differs from the
    header's is rejected, or fails the job if ``strict`` is set. Use ``read_landing_folder`` for
    files with different headers.
    """
    if file_format not in LINE_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(LINE_FORMATS)}."
        )
    if file_format != "csv":
        return Source(spark.read.load(path, file_format, primitivesAsString=True), None)

    header, records_df = read_records(spark, path)
    reason_expr = f"if(size(fields) = {len(header)}, NULL, size(fields) || ' fields, not {len(header)}')"
    records_df = with_columns(records_df, reason=reason_expr)
    is_valid = "reason IS NULL"
    if strict:
        error_expr = (
            f"concat_ws(': ', '{RAGGED_RECORD_ERROR}', file, reason, left(text, 200))"
        )
        is_valid = f"assert_true({is_valid}, {error_expr}) IS NULL"
    field_exprs = (f"nullif(get(fields, {index}), '')" for index in range(len(header)))
    return Source(
        records_df.filter(is_valid).selectExpr(*field_exprs).toDF(*header),
        records_df.filter("reason IS NOT NULL").select("file", "reason", "text"),
    )


def read_lines(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read invoice lines in strict mode, for callers that do not quarantine rejected records."""
    return read_source(spark, path, file_format, strict=True).lines


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 export files, whose schemas may differ, as one row per file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        *named(
            file_id="xxhash64(path)",
            file_name="substring_index(path, '/', -1)",
            file_format="lower(substring_index(path, '.', -1))",
            landed_at="CAST(modificationTime AS TIMESTAMP_NTZ)",
            body="make_valid_utf8(CAST(content AS STRING))",
        )
    )
