"""Views of cleaned lines used as inputs to marts and analyses.

Each accepts ``raw_transactions`` or ``fact_transactions``.
"""

from pyspark.sql import DataFrame

from tillbook.functions.dates import to_day, month_start
from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import (
    AMOUNT_TYPE,
    UNITS_TYPE,
    exact_line_units,
    exact_line_value,
    line_units_parts,
    line_value_parts,
)
from tillbook.rules import DEFAULT_RULES, TradingRules

IS_FACT = "(invoice_id IS NOT NULL AND invoice_date IS NOT NULL)"
HAS_CUSTOMER = "customer_id IS NOT NULL"


def fact_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with an invoice id and date, and add ``day``, ``month`` and exact amounts.

    ``revenue`` and ``units`` are null except on sales; ``returned`` is null except on returns.
    """
    return _with_amounts(lines.filter(IS_FACT))


def order_summary(raw: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts by invoice, customer, country, day and line type.

    The result is much smaller than the input and supports every table that doesn't involve
    products. Rows matching ``IS_FACT`` can replace ``fact_lines``, with ``invoice_date`` truncated
    to the day.
    """
    keys = ["invoice_id", "customer_id", "country", "day", "is_sale", "is_return"]
    sums = named(
        lines="count(*)",
        revenue=line_value_parts("if(is_sale, sales_revenue, NULL)")
        .summed()
        .joined(AMOUNT_TYPE),
        units=line_units_parts("if(is_sale, quantity, NULL)")
        .summed()
        .joined(UNITS_TYPE),
        returned=line_value_parts("if(is_return, return_value, NULL)")
        .summed()
        .joined(AMOUNT_TYPE),
    )
    orders = with_columns(raw, day=to_day("invoice_date")).groupBy(keys).agg(*sums)
    return with_columns(orders, invoice_date="day", month=month_start("day"))


def _with_amounts(lines: DataFrame) -> DataFrame:
    return with_columns(
        lines,
        day=to_day("invoice_date"),
        month=month_start("invoice_date"),
        revenue=f"if(is_sale, {exact_line_value('sales_revenue')}, NULL)",
        units=f"if(is_sale, {exact_line_units('quantity')}, NULL)",
        returned=f"if(is_return, {exact_line_value('return_value')}, NULL)",
    )


def sales_and_returns(lines: DataFrame) -> DataFrame:
    """Filter fact lines to sales and returns."""
    return fact_lines(lines).filter("is_sale OR is_return")


def sales(lines: DataFrame) -> DataFrame:
    """Filter fact lines to sales, including those without a customer id."""
    return fact_lines(lines).filter("is_sale")


def customer_sales(lines: DataFrame) -> DataFrame:
    """Filter fact lines to sales with a customer id."""
    return sales(lines).filter(HAS_CUSTOMER)


def merchandise_sales(
    lines: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter fact lines to merchandise sales, excluding postage, fees and adjustments."""
    return sales(lines).filter(rules.is_merchandise)
