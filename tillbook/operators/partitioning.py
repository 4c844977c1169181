"""Repartitioning with the number of partitions derived from the row count.

Spark sizes tasks by compressed bytes, which poorly predict hash table size when rows are mostly
distinct or are exploded within the task. After ``spread``, a grouping that includes the partition
keys needs no further shuffle, and more input means more tasks rather than larger hash tables.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.session import estimate_input_bytes, get_shuffle_partitions

ROWS_PER_TASK = 500_000
# Tasks may shrink to this fraction of ROWS_PER_TASK to avoid leaving cores idle.
_SMALLEST_SHARE = 0.05
# Approximate size of a line item in Parquet. Less compact formats just get extra tasks.
_BYTES_PER_ROW = 12


def spread(
    df: DataFrame, keys: Sequence[str | Column], rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed. The partition count never affects results.

    ``rows`` is the total row count to size the tasks for, and defaults to the estimated input rows.
    """
    rows = estimated_rows(df) if rows is None else rows
    return df.repartition(task_count(df.sparkSession, rows), *keys)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for the given row count."""
    tasks = rows / ROWS_PER_TASK
    return ceil(
        max(
            1,
            tasks,
            min(spark.sparkContext.defaultParallelism, tasks / _SMALLEST_SHARE),
        )
    )


def estimated_rows(df: DataFrame) -> int:
    """Estimate input rows from source size; if unknown, assume every shuffle partition is full."""
    input_bytes = estimate_input_bytes(df)
    if input_bytes is None:
        return get_shuffle_partitions(df.sparkSession) * ROWS_PER_TASK
    return input_bytes // _BYTES_PER_ROW
