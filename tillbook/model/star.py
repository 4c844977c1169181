"""The star schema. Dimensions use all cleaned lines, even those excluded from the fact table."""

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_key, to_day, year_month
from tillbook.functions.expressions import with_columns, named
from tillbook.model.lines import HAS_CUSTOMER, IS_FACT
from tillbook.operators.joins import join_lookup
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.ranking import (
    count_rows_by_file,
    number_stored_rows,
    running_totals,
)
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import STAR_SCHEMAS, column_names
from tillbook.session import get_broadcast_threshold
from tillbook.storage.scratch import materialize, stage, stage_with_size


def dim_date(raw: DataFrame) -> DataFrame:
    """Build the date dimension, one row per invoice day. Weekdays are 1 (Monday) to 7 (Sunday)."""
    days = raw.filter("invoice_date IS NOT NULL").select(
        *named(day=to_day("invoice_date"))
    )
    return days.distinct().select(
        *named(
            date_key=date_key("day"),
            calendar_date="day",
            year="year(day)",
            quarter="quarter(day)",
            month="month(day)",
            month_name="date_format(make_date(2001, month(day), 15), 'MMMM')",
            year_month=year_month("day"),
            weekday_number="weekday(day) + 1",
            # date_format uses the session time zone, and some zones have skipped entire days.
            weekday_name="date_format(date_add(DATE '2001-01-15', weekday(day)), 'EEEE')",
            is_weekend="weekday(day) >= 5",
        )
    )


def aggregate_customer_activity(raw: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate line counts and first/last dates by customer and country for ``dim_customer``."""
    return (
        raw.filter(HAS_CUSTOMER)
        .groupBy("customer_id", "country")
        .agg(
            *named(
                lines=f"sum({weight})",
                first_seen_date=to_day("min(invoice_date)"),
                last_seen_date=to_day("max(invoice_date)"),
            )
        )
    )


def customers_from_activity(activity: DataFrame) -> DataFrame:
    """Build the customer dimension from ``aggregate_customer_activity`` output.

    The input must have one row per customer and country.
    """
    return activity.groupBy("customer_id").agg(
        *named(
            first_seen_date="min(first_seen_date)",
            last_seen_date="max(last_seen_date)",
            primary_country="min_by(country, (-lines, country)) FILTER (WHERE country IS NOT NULL)",
        )
    )


def dim_customer(raw: DataFrame, weight: str = "1") -> DataFrame:
    """Build the customer dimension with first/last seen dates and the most frequent country.

    Ties are broken by ascending country name. ``weight`` is a SQL expression for the number of
    lines each row represents.
    """
    return customers_from_activity(aggregate_customer_activity(raw, weight))


def product_labels(raw: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Return each product's type and latest description (on ties, the one that sorts last).

    Lines are first reduced to one row per product and description using a hash aggregate. Selecting
    a string directly from the lines would require a sort aggregate over all of them.
    """
    is_valid = "description IS NOT NULL AND last_used IS NOT NULL"
    latest_description = (
        f"max_by(description, (last_used, description)) FILTER (WHERE {is_valid})"
    )
    return (
        raw.filter("product_id IS NOT NULL")
        .groupBy("product_id", "description")
        .agg(*named(last_used="max(invoice_date)"))
        .groupBy("product_id")
        .agg(
            *named(
                product_description=latest_description, product_type=rules.product_type
            )
        )
    )


def median_prices(raw: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the exact median of each product's positive unit prices, ignoring quantity."""
    priced_lines = raw.filter("unit_price > 0")
    percentiles = {"median_unit_price": 0.5}
    return exact_percentiles(
        priced_lines, ["product_id"], "unit_price", percentiles, weight
    )


def aggregate_product_activity(raw: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate line counts and latest date by product, description and price for the dimension."""
    return (
        raw.filter("product_id IS NOT NULL")
        .groupBy("product_id", "description", "unit_price")
        .agg(*named(lines=f"sum({weight})", invoice_date="max(invoice_date)"))
    )


def products_from_activity(
    activity: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the product dimension from ``aggregate_product_activity`` output."""
    return (
        product_labels(activity, rules)
        .join(median_prices(activity, "lines"), "product_id", "left")
        .select(column_names(STAR_SCHEMAS["dim_product"]))
    )


def dim_product(raw: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Build the product dimension (latest description, median price and type) in a single scan."""
    return products_from_activity(materialize(aggregate_product_activity(raw)), rules)


def dim_country(raw: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Build the country dimension, with surrogate keys assigned from 1 in name order.

    Keys can shift when a rebuild finds a new country.
    """
    countries = _country_keys(*stage_with_size(raw.select("country").distinct()))
    return with_columns(countries, market_type=rules.market_type)


def with_dimension_keys(
    raw: DataFrame, countries: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Add ``date_key`` and look up ``country_key`` in ``dim_country`` (null if unmatched).

    ``size_bytes`` is an upper bound on the size of ``countries``. If it is within the broadcast
    threshold, the lookup table does not need to be measured.
    """
    size_bytes = (
        size_bytes
        if size_bytes and size_bytes <= get_broadcast_threshold(raw.sparkSession)
        else None
    )
    lines = with_columns(raw.drop("country_key"), date_key=date_key("invoice_date"))
    lookup = countries.select("country", "country_key")
    return join_lookup(lines, lookup, ["country"], "left", lookup_size=size_bytes)


def line_census(stored_lines: DataFrame, **counts: str) -> tuple[DataFrame, int]:
    """Count stored lines by file and country in one narrow scan, along with extra ``counts``."""
    return count_rows_by_file(stored_lines, IS_FACT, ["country"], **counts)


def fact_transactions(
    raw: DataFrame,
    is_stored: bool = False,
    file_counts: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Build the fact table from lines with an invoice id and date, numbered from 1.

    Duplicates are kept. Set ``is_stored`` if the rows of ``raw`` map one-to-one to those of a
    Parquet table, so they can be numbered in place. Otherwise they are staged to scratch storage to
    keep the numbering stable. ``file_counts`` is that table's ``line_census``, if already computed.
    """
    id_col, *columns = column_names(STAR_SCHEMAS["fact_transactions"])
    lines = raw.select(column_names(STAR_SCHEMAS["raw_transactions"])).drop(
        "description"
    )
    lines = lines if is_stored else stage(lines)
    counts, size_bytes = file_counts or line_census(lines)
    numbered = number_stored_rows(lines, IS_FACT, id_col, (counts, size_bytes))
    return with_dimension_keys(
        numbered, _country_keys(counts, size_bytes), size_bytes
    ).select(id_col, *columns)


def _country_keys(df: DataFrame, size_bytes: int) -> DataFrame:
    """Assign surrogate keys to the countries in a stored table of size ``size_bytes``."""
    ranked = running_totals(
        df.filter("country IS NOT NULL"), size_bytes, "country", "1L"
    )
    return ranked.selectExpr("running_sum AS country_key", "country")
