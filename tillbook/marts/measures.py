"""Measure definitions shared by all sales marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillbook.functions.expressions import named
from tillbook.functions.money import round_money, money_per, round_units

# Aggregates over sale lines or ``aggregate_orders`` output. Revenue is gross of returns.
REVENUE = round_money("sum(revenue)")
ORDERS = "count(DISTINCT invoice_id)"
CUSTOMERS = "count(DISTINCT customer_id)"
UNITS_SOLD = round_units("sum(units)")
AVERAGE_ORDER_VALUE = money_per("sum(revenue)", ORDERS)


def aggregate_orders(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Aggregate sales to one row per key, invoice and customer.

    Combining two distinct counts with a sum makes Spark expand each row into three, which is
    cheaper on orders than on lines. Downstream counts still need DISTINCT, because an invoice can
    span several customers, countries or days.
    """
    return sales.groupBy(*keys, "invoice_id", "customer_id").agg(
        *named(revenue="sum(revenue)", units="sum(units)")
    )


def explode_members(
    lines: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode each line into one row per non-null value in ``columns``, with the others null.

    After deduplication, a plain ``count(column)`` per key gives that column's distinct count.
    """
    diagonal = (
        column if column == row else "NULL" for row in columns for column in columns
    )
    stack_expr = (
        f"stack({len(columns)}, {', '.join(diagonal)}) AS ({', '.join(columns)})"
    )
    any_not_null = " OR ".join(f"{column} IS NOT NULL" for column in columns)
    return lines.selectExpr(*keys, stack_expr).filter(any_not_null)
