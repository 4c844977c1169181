"""Helpers for comparing query results with DuckDB and with each other."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}

# Unrounded columns are compared with a floating-point tolerance. All others must match exactly.
_UNROUNDED_COLUMNS = {
    "margin",
    "margin_per_order",
    "margin_rate",
    "median_order_value",
    "median_unit_price",
    "p90_order_value",
    "price_ratio",
    "product_cost",
    "service_revenue_share",
    "share_repurchased",
    "shipping_cost",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each invoice and cost table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in [
        *Path(data_dir).glob("invoice_*"),
        *Path(data_dir).glob("*_costs.parquet"),
    ]:
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. NaN equals NaN, and -0.0 differs from 0.0."""
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    if unexpected or missing:
        pytest.fail(
            f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    cursor = connect(data_dir).execute(query)
    duckdb_types = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in duckdb_types
    ]

    def split_exact_approx(rows: list[tuple]) -> tuple[list[list], list[float]]:
        cells = [list(zip(df.columns, row, strict=True)) for row in rows]
        exact_rows = [
            [
                value is None if name in _UNROUNDED_COLUMNS else value
                for name, value in row
            ]
            for row in cells
        ]
        order = sorted(range(len(rows)), key=lambda i: repr(exact_rows[i]))
        approx_values = [
            value or 0.0
            for i in order
            for name, value in cells[i]
            if name in _UNROUNDED_COLUMNS
        ]
        return exact_rows, approx_values

    actual = collect_rows(df)
    expected = cursor.fetchall()
    if _UNROUNDED_COLUMNS.isdisjoint(df.columns):
        assert_same_rows(actual, expected)
    else:
        (actual, actual_approx), (expected, expected_approx) = split_exact_approx(
            actual
        ), split_exact_approx(expected)
        assert_same_rows(actual, expected)
        assert actual_approx == pytest.approx(expected_approx, rel=1e-12)
