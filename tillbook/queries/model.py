"""Queries for data cleaning and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import audits
from tillbook.model import cleaning, star
from tillbook.queries.inputs import load_cleaned_lines, derive_table, ledger, read_table
from tillbook.queries.vocabulary import (
    LEDGER_COLUMNS,
    LINE_CTES,
    strip_whitespace_sql,
    build_line_ctes,
)
from tillbook.schemas import LINE_COLUMNS

_LINE_SELECT_LIST = ", ".join(LINE_COLUMNS)
_FLAGS = "is_cancelled, is_sale, is_return"
_MEASURES = "line_value, sales_revenue, return_value"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its original column names."""
    return ledger(spark, data_dir)


READ_LINES_SQL = f"SELECT {LEDGER_COLUMNS} FROM invoice_lines"


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spreadsheet rows into typed invoice lines; unparseable values become null."""
    sheet_df = read_table(spark, data_dir, "invoice_sheet_rows")
    return cleaning.coerce_types(cleaning.normalize_headers(sheet_df))


_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_TYPED_SHEET = rf"""(
SELECT row_id, invoice_no, stock_code, description, country,
    if(isfinite(units), units, NULL) AS quantity,
    price AS unit_price,
    if(account = floor(account), try_cast(account AS BIGINT), NULL) AS customer_id,
    CASE
        WHEN moment SIMILAR TO '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d)?)?'
        THEN try_cast(moment AS TIMESTAMP)
        WHEN moment SIMILAR TO '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d'
        THEN try_strptime(moment, '%m/%d/%Y %H:%M')
    END AS invoice_date
FROM (
    SELECT *, trim(invoice_date, ' ') AS moment,
        if(quantity SIMILAR TO {_NUMBER_PATTERN}, try_cast(quantity AS DOUBLE), NULL) AS units,
        if(unit_price SIMILAR TO {_NUMBER_PATTERN}, try_cast(unit_price AS DOUBLE), NULL) AS price,
        if(customer_id SIMILAR TO {_NUMBER_PATTERN}, try_cast(customer_id AS DECIMAL(38,18)), NULL)
            AS account
    FROM invoice_sheet_rows
))"""
COERCE_TYPES_SQL = (
    f"{build_line_ctes(_TYPED_SHEET)} SELECT row_id, {_LINE_SELECT_LIST} FROM raw"
)


# Candidate date formats for the spreadsheet source, mapped to their DuckDB strptime equivalents.
SHEET_DATE_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "yyyy-MM-dd HH:mm": "%Y-%m-%d %H:%M",
    "yyyy-MM-ddTHH:mm:ss": "%Y-%m-%dT%H:%M:%S",
    "yyyy-MM-ddTHH:mm:ss.SSS": "%Y-%m-%dT%H:%M:%S.%g",
    "yyyy-MM-dd": "%Y-%m-%d",
    "M/d/yyyy H:mm:ss": "%m/%d/%Y %H:%M:%S",
    "M/d/yyyy H:mm": "%m/%d/%Y %H:%M",
    "d/M/yyyy H:mm": "%d/%m/%Y %H:%M",
}


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parseable and ambiguous spreadsheet rows for each candidate date format."""
    sheet_df = read_table(spark, data_dir, "invoice_sheet_rows")
    return audits.date_format_audit(sheet_df, list(SHEET_DATE_FORMATS))


DATE_FORMAT_AUDIT_SQL = rf"""
WITH formats AS (
    SELECT unnest(range({len(SHEET_DATE_FORMATS) + 1}))::INT AS format_no,
        unnest({["", *SHEET_DATE_FORMATS]}).replace('.', '\.')
            .regexp_replace('\b[MdH]\b', '[0-9][0-9]?', 'g')
            .regexp_replace('[yMdHmsS]', '[0-9]', 'g') AS shape
),
cells AS (
    SELECT row_id, trim(invoice_date, ' ') AS cell,
        [{", ".join(f"try_strptime(cell, '{strptime_format}')" for strptime_format in SHEET_DATE_FORMATS.values())}]
            AS attempts
    FROM invoice_sheet_rows
),
readings AS (
    SELECT row_id, format_no, attempts[format_no] AS reading
    FROM cells JOIN formats ON regexp_full_match(cell, shape) WHERE year(reading) >= 1
),
assigned AS (
    SELECT coalesce(min(format_no), 0) AS format_no, arg_min(reading, format_no) AS reading,
        count(DISTINCT reading) > 1 AS is_ambiguous
    FROM cells LEFT JOIN readings USING (row_id) GROUP BY row_id
)
SELECT format_no,
    (SELECT count(*) FROM readings WHERE readings.format_no = formats.format_no) AS readable_rows,
    count(is_ambiguous) AS assigned_rows, count(*) FILTER (is_ambiguous) AS ambiguous_rows,
    min(reading) AS earliest, max(reading) AS latest
FROM formats LEFT JOIN assigned USING (format_no) GROUP BY formats.format_no"""


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cancellation, sale and return flags to the spreadsheet invoice lines."""
    return cleaning.classify_lines(coerce_types(spark, data_dir))


CLASSIFY_LINES_SQL = f"{build_line_ctes(_TYPED_SHEET)} SELECT row_id, {_LINE_SELECT_LIST}, {_FLAGS} FROM raw"


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add line value, sales revenue and return value to the classified spreadsheet lines."""
    return cleaning.line_measures(classify_lines(spark, data_dir))


LINE_MEASURES_SQL = f"""{build_line_ctes(_TYPED_SHEET)}
SELECT row_id, {_LINE_SELECT_LIST}, {_FLAGS}, {_MEASURES} FROM raw"""


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned ledger lines with classification flags and measures."""
    return load_cleaned_lines(spark, data_dir)


RAW_TRANSACTIONS_SQL = (
    f"{LINE_CTES} SELECT {_LINE_SELECT_LIST}, {_FLAGS}, {_MEASURES} FROM raw"
)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with one row per distinct transaction date."""
    return derive_table(spark, data_dir, "dim_date")


DIM_DATE_SQL = f"""{LINE_CTES}
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    left(d::VARCHAR, 7) AS year_month, isodow(d)::INT AS weekday_number,
    dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend
FROM (SELECT day AS d FROM raw WHERE day IS NOT NULL GROUP BY day)"""


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with first and last seen dates and most frequent country."""
    return derive_table(spark, data_dir, "dim_customer")


DIM_CUSTOMER_SELECT = """
SELECT customer_id, first_seen_date, last_seen_date, country AS primary_country
FROM (
    SELECT customer_id, min(day) AS first_seen_date, max(day) AS last_seen_date
    FROM raw WHERE customer_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT customer_id, country FROM raw WHERE country IS NOT NULL GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
) USING (customer_id)"""
DIM_CUSTOMER_SQL = LINE_CTES + DIM_CUSTOMER_SELECT


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with latest description, median price and product type."""
    return derive_table(spark, data_dir, "dim_product")


DIM_PRODUCT_SELECT = """
SELECT product_id,
    first(description ORDER BY invoice_date DESC, description DESC)
        FILTER (description IS NOT NULL AND invoice_date IS NOT NULL) AS product_description,
    quantile_cont(if(unit_price > 0, unit_price, NULL), 0.5) AS median_unit_price,
    if(is_merchandise, 'Merchandise', 'Service or adjustment') AS product_type
FROM raw WHERE product_id IS NOT NULL GROUP BY product_id, is_merchandise"""
DIM_PRODUCT_SQL = LINE_CTES + DIM_PRODUCT_SELECT


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension, with consecutive surrogate keys and market type."""
    return derive_table(spark, data_dir, "dim_country")


MARKET_TYPE = "if(country = 'United Kingdom', 'Domestic', 'International')"
DIM_COUNTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY country) AS country_key, country, {MARKET_TYPE} AS market_type
FROM (SELECT {strip_whitespace_sql("country")} AS country FROM invoice_lines GROUP BY 1)
WHERE country IS NOT NULL"""


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level fact table, with date and country keys and consecutive line numbers.

    Line numbering is nondeterministic, so the equivalent SQL covers only the other columns.
    """
    return star.fact_transactions(load_cleaned_lines(spark, data_dir), is_stored=True)


UNNUMBERED_FACT_SQL = f"""{LINE_CTES}
SELECT invoice_id, strftime(day, '%Y%m%d')::INT AS date_key, invoice_date, customer_id, product_id,
    country_key, quantity, unit_price, {_MEASURES}, is_sale, is_return, is_cancelled
FROM fact LEFT JOIN ({DIM_COUNTRY_SQL}) USING (country)"""
