"""Invoice line cleaning. All steps are row-wise; none filters, aggregates or shuffles rows."""

from pyspark.sql import DataFrame

from tillbook.errors import SourceColumnsError
from tillbook.functions.cells import (
    finite_or_null,
    parse_moment,
    parse_number,
    parse_whole_number,
)
from tillbook.functions.expressions import with_columns
from tillbook.functions.text import normalize_column_name, strip
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import LINE_COLUMNS

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_DATETIME_TYPES = {"date", "timestamp", "timestamp_ntz"}


def clean_lines(source: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Clean source lines into ``raw_transactions``, keeping columns beyond the required eight."""
    return line_measures(
        classify_lines(coerce_types(normalize_headers(source), rules), rules)
    )


def normalize_headers(source: DataFrame) -> DataFrame:
    """Normalize column names and validate that each required column appears exactly once."""
    names = [normalize_column_name(header) for header in source.columns]
    errors = [
        f"{name} is {'named more than once' if name in names else 'missing'}"
        for name in LINE_COLUMNS
        if names.count(name) != 1
    ]
    if errors:
        raise SourceColumnsError(
            f"In source columns {source.columns}: {'; '.join(errors)}."
        )
    return source.toDF(*names)


def coerce_types(lines: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Cast the eight required columns from string or typed input. Unparseable values become null.

    Descriptions and countries are trimmed. Ids are not, because a padded code is a distinct code.
    """
    dtypes = dict(lines.dtypes)

    def to_string(column: str) -> str:
        return f"CAST({column} AS STRING)"

    def to_double(column: str) -> str:
        if dtypes[column] in _INTEGER_TYPES:
            return f"CAST({column} AS DOUBLE)"
        return (
            finite_or_null(column)
            if dtypes[column] == "double"
            else parse_number(to_string(column))
        )

    return with_columns(
        lines,
        invoice_id=to_string("invoice_id"),
        product_id=to_string("product_id"),
        description=strip(to_string("description")),
        quantity=to_double("quantity"),
        invoice_date=(
            "CAST(invoice_date AS TIMESTAMP_NTZ)"
            if dtypes["invoice_date"] in _DATETIME_TYPES
            else parse_moment(to_string("invoice_date"), rules.date_formats)
        ),
        unit_price=to_double("unit_price"),
        customer_id=(
            "CAST(customer_id AS BIGINT)"
            if dtypes["customer_id"] in _INTEGER_TYPES
            else parse_whole_number(to_string("customer_id"))
        ),
        country=strip(to_string("country")),
    )


def classify_lines(lines: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Flag cancellations, sales and returns. A line is a sale, a return or neither, never both.

    Comparisons on null values are treated as false, so the flags are never null.
    """

    def null_safe(column: str, comparison: str) -> str:
        return f"({column} IS NOT NULL AND {column} {comparison})"

    is_billable = f"{null_safe('quantity', '> 0')} AND {null_safe('unit_price', '> 0')}"
    return with_columns(
        lines,
        is_cancelled=rules.is_cancelled,
        is_sale=f"{is_billable} AND NOT {rules.is_cancelled}",
        is_return=f"{null_safe('quantity', '< 0')} OR {rules.is_cancelled}",
    )


def line_measures(lines: DataFrame) -> DataFrame:
    """Add ``line_value``, ``sales_revenue`` and ``return_value``.

    ``return_value`` is non-negative, or null for a return of unknown value. Adding 0 normalizes
    negative zero.
    """
    return with_columns(
        with_columns(lines, line_value="quantity * unit_price + 0D"),
        sales_revenue="if(is_sale, line_value, 0D)",
        return_value="if(NOT is_return OR line_value >= 0, 0D, -line_value)",
    )
