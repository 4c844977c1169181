"""Helpers for using Spark SQL expressions in the DataFrame API."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grouping key for a two-stage sketch merge, so no task receives a sketch from every partition.
SKETCH_SHARD = "spark_partition_id() % 256"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def named(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
