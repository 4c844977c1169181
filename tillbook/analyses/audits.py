"""Reconciliation and data quality audits that explain totals and flag lines for review."""

from collections.abc import Mapping

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.cells import parse_moment
from tillbook.functions.dates import to_day, day_diff
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import (
    exact,
    exact_line_value,
    round_money,
    ratio,
    total,
    round_units,
)
from tillbook.marts.measures import REVENUE
from tillbook.model.cleaning import normalize_headers
from tillbook.model.lines import (
    HAS_CUSTOMER,
    IS_FACT,
    customer_sales,
    merchandise_sales,
)
from tillbook.model.star import median_prices
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import spread
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import LINE_COLUMNS
from tillbook.session import run_concurrently
from tillbook.storage.scratch import stage

# Revenue column of each mart that reports revenue.
REVENUE_COLUMNS = {
    "kpi_summary": "revenue",
    "monthly_performance": "revenue",
    "country_performance": "revenue",
    "product_performance": "revenue",
    "rfm_segments": "monetary_value",
}


def mart_reconciliation(
    raw: DataFrame, marts: Mapping[str, DataFrame], rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each mart's revenue against source sales minus the mart's intended exclusions.

    Mart totals are aggregated from the supplied marts, independently of the source. A mart is
    ``reconciled`` if the difference is within a rounding tolerance of half a penny per row.
    """
    mart_filters = dict.fromkeys(REVENUE_COLUMNS, "true") | {
        "country_performance": "country IS NOT NULL",
        "product_performance": f"coalesce({rules.is_merchandise}, false)",
        "rfm_segments": HAS_CUSTOMER,
    }
    coverage = (
        raw.filter("is_sale")
        .groupBy(
            *named(
                **{mart: f"{IS_FACT} AND {expr}" for mart, expr in mart_filters.items()}
            )
        )
        .agg(
            *named(
                lines="count(*)", revenue=f"sum({exact_line_value('sales_revenue')})"
            )
        )
        .unpivot(["lines", "revenue"], list(mart_filters), "mart", "is_covered")
    )
    source_totals = coverage.select(
        "mart",
        *named(
            source_revenue="revenue",
            excluded_lines="if(is_covered, 0, lines)",
            excluded_revenue="if(is_covered, 0, revenue)",
        ),
    )
    mart_totals = [
        marts[mart].agg(
            *named(
                mart=f"'{mart}'",
                mart_rows="count(*)",
                mart_revenue=f"sum({exact(column)})",
            )
        )
        for mart, column in REVENUE_COLUMNS.items()
    ]
    # Run each aggregation as a separate job. A single plan would divide the tasks among them,
    # limiting the parallelism of each.
    unioned = union_all(
        run_concurrently(raw.sparkSession, stage, [source_totals, *mart_totals])
    )
    totals = unioned.groupBy("mart").agg(
        *named(**{col: total(col) for col in unioned.columns[1:]})
    )
    diff_expr = "source_revenue - excluded_revenue - mart_revenue"
    return with_columns(
        totals,
        source_revenue="double(source_revenue)",
        excluded_revenue="double(excluded_revenue)",
        mart_revenue="double(mart_revenue)",
        rounding_gap=f"double({diff_expr})",
        reconciled=f"abs({diff_expr}) <= 0.005 * mart_rows",
    )


def invoice_integrity_audit(raw: DataFrame) -> DataFrame:
    """Find invoices with duplicate or undated lines, or multiple customers, countries or days.

    Lines are aggregated in stages, to distinct lines and then to distinct invoice headers, so the
    three distinct counts process about one row per invoice and no task needs a whole invoice.
    """
    invoice_headers = (
        spread(raw.filter("invoice_id IS NOT NULL"), ["invoice_id", "product_id"])
        .groupBy(LINE_COLUMNS)
        .agg(*named(copies="count(*)"))
        .groupBy(
            "invoice_id", "customer_id", "country", *named(day=to_day("invoice_date"))
        )
        .agg(*named(lines="sum(copies)", surplus="sum(copies - 1)"))
    )
    invoices = invoice_headers.groupBy("invoice_id").agg(
        *named(
            line_count="sum(lines)",
            surplus_lines="sum(surplus)",
            customers="count(DISTINCT customer_id)",
            countries="count(DISTINCT country)",
            days="count(DISTINCT day)",
            undated_lines="sum(if(day IS NULL, lines, 0))",
        )
    )
    return invoices.filter(
        "surplus_lines + undated_lines > 0 OR greatest(customers, countries, days) > 1"
    )


def repeated_orders(lines: DataFrame) -> DataFrame:
    """Find orders whose lines duplicate an earlier order from the same customer.

    A same-day duplicate suggests an order entered twice; a later one may be a standing order.
    The original is the earliest order, with ties broken by the lowest invoice ID. To avoid pairwise
    comparison, orders are grouped by line count, revenue and the sum of their lines' 64-bit hashes.
    That sum is independent of line order and supports partial aggregation.
    """
    checksum = "sum(CAST(xxhash64(product_id, quantity, unit_price) AS DECIMAL(20,0)))"
    orders = stage(
        customer_sales(lines)
        .groupBy("invoice_id", "customer_id")
        .agg(
            *named(
                sale_lines="count(*)",
                revenue=REVENUE,
                content=checksum,
                at="min(invoice_date)",
            )
        )
    )
    match_keys = ["customer_id", "sale_lines", "revenue"]
    originals = (
        orders.groupBy(*match_keys, "content")
        .agg(*named(original="min(struct(at, invoice_id))", copies="count(*)"))
        .filter("copies > 1")
    )
    return (
        join_lookup(orders, originals, [*match_keys, "content"])
        .filter("invoice_id != original.invoice_id")
        .select(
            "invoice_id",
            *match_keys,
            *named(
                order_date=to_day("at"),
                original_invoice_id="original.invoice_id",
                days_since_original=day_diff("original.at", "at"),
            ),
        )
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare revenue and orders between two versions of ``monthly_performance``.

    A month missing from one version is treated as 0 in that version.
    """
    previous = before.select(
        "month", *named(previous_revenue="revenue", previous_orders="orders")
    )
    joined = previous.join(
        after.select("month", "revenue", "orders"), "month", "full"
    ).fillna(0)
    change = f"{exact('revenue')} - {exact('previous_revenue')}"
    return with_columns(
        joined,
        revenue_change=round_money(change),
        change_rate=ratio(change, "previous_revenue"),
    )


def date_format_audit(source: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Summarize how each date format parses a text source's dates.

    Formats are numbered from 1; 0 represents rows without a parseable date. A row is ``assigned``
    to the first format that parses it, as in a build with these formats. It is ``ambiguous`` if
    another format parses it to a different timestamp.
    """
    cells = (
        normalize_headers(source).groupBy(*named(cell="string(invoice_date)")).count()
    )
    parse_exprs = [parse_moment("cell", [date_format]) for date_format in date_formats]
    # Add a zero-count placeholder so that every format gets an output row, even for empty input.
    cells = with_columns(
        union_all([cells, source.sparkSession.sql("SELECT 0L AS count")]),
        readings=f"array({', '.join([parse_moment('cell', []), *parse_exprs])})",
    )
    cells = with_columns(cells, times="array_distinct(array_compact(readings))")
    parse_results = cells.selectExpr(
        "count",
        "size(times) > 1 AS is_ambiguous",
        "coalesce(array_position(readings, get(times, 0)) - 1, 0) AS chosen",
        "posexplode(readings) AS (format_no, reading)",
    )
    return parse_results.groupBy("format_no").agg(
        *named(
            readable_rows="sum(if(reading IS NULL, 0, count))",
            assigned_rows="sum(if(format_no = chosen, count, 0))",
            ambiguous_rows="sum(if(format_no = chosen AND is_ambiguous, count, 0))",
            earliest="min(if(format_no = chosen, reading, NULL))",
            latest="max(if(format_no = chosen, reading, NULL))",
        )
    )


def flag_price_outliers(
    raw: DataFrame, factor: int = 5, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return merchandise sales with the product's ``median_unit_price`` and ``is_outlier``."""
    medians = median_prices(raw.filter(rules.is_merchandise))
    # The midpoint of two prices can have a seventh decimal place, so double both sides to compare.
    medians = with_columns(medians, doubled_median=exact("2 * median_unit_price"))
    price = f"2 * {exact_line_value('unit_price')}"
    return with_columns(
        join_lookup(merchandise_sales(raw, rules), medians, ["product_id"]),
        is_outlier=f"{price} > {factor} * doubled_median OR {factor} * {price} < doubled_median",
    )


def price_outlier_lines(
    raw: DataFrame, factor: int = 5, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return merchandise sales priced over ``factor`` times above or below the product's median."""
    return (
        flag_price_outliers(raw, factor, rules)
        .filter("is_outlier")
        .selectExpr(
            "invoice_id",
            "product_id",
            "invoice_date",
            "customer_id",
            f"{round_units('quantity')} AS quantity",
            "unit_price",
            "median_unit_price",
            "unit_price / median_unit_price AS price_ratio",
        )
    )
