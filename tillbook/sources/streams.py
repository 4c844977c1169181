"""Structured Streaming source for incoming Parquet files."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.files import StoragePath

MAX_BYTES_PER_BATCH = 64 * 2**30


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single file with an explicit schema.

    A backlog is processed in micro-batches of ``files_per_batch`` files, or 64 GiB by default,
    which limits how much data must be reprocessed after a failure.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, path).is_file():
        # The file source only accepts directories and globs, so turn the file name into a glob.
        path = re.sub("[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)
