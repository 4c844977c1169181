"""Market rankings and order metrics by country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import ratio, total
from tillbook.marts.measures import REVENUE, UNITS_SOLD
from tillbook.model.lines import merchandise_sales, sales
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.ranking import top_per_group
from tillbook.rules import DEFAULT_RULES, INTERNATIONAL, TradingRules
from tillbook.storage.scratch import materialize


def top_markets(countries: DataFrame, n: int = 16) -> DataFrame:
    """Return the top ``n`` ``country_performance`` rows by revenue, then country ascending."""
    return countries.orderBy(F.desc("revenue"), "country").limit(n)


def filter_international(countries: DataFrame) -> DataFrame:
    """Filter ``country_performance`` to international markets."""
    return countries.filter(f"market_type = '{INTERNATIONAL}'")


def top_international_markets(countries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` international markets by revenue.

    Shares remain relative to all markets, including the domestic market.
    """
    return top_markets(filter_international(countries), n).drop("market_type")


def market_order_economics(
    raw: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute order value percentiles, products per order and service revenue share per market.

    An order consists of the sale lines for one invoice and country. Service revenue covers postage
    and fees. Percentiles are exact.
    """
    sale_lines = sales(raw).filter("country IS NOT NULL")
    service_revenue = f"sum(revenue) FILTER (WHERE NOT {rules.is_merchandise})"
    order_value_counts = materialize(
        sale_lines.groupBy("country", "invoice_id")
        .agg(*named(value="sum(revenue)", services=service_revenue))
        .groupBy("country", "value")
        .agg(*named(orders="count(*)", services="sum(services)"))
    )
    levels = {"median_order_value": 0.5, "p90_order_value": 0.9}
    percentiles = exact_percentiles(
        order_value_counts, ["country"], "value", levels, weight="orders"
    )

    order_products = sale_lines.filter(rules.is_merchandise).select(
        "country", "invoice_id", "product_id"
    )
    ratio_aggs = {
        "products_per_order": "count(product_id) / sum(orders)",
        "service_revenue_share": f"try_divide(double({total('services')}), sum(value * orders))",
    }
    return (
        union_all([order_value_counts, order_products.distinct()])
        .groupBy("country")
        .agg(*named(orders="sum(orders)", **ratio_aggs))
        .join(percentiles, "country", "left")
        .select("country", "orders", *levels, *ratio_aggs)
    )


def top_products_per_market(
    raw: DataFrame, n: int = 5, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each market's top ``n`` products with their share of its merchandise revenue."""
    product_totals = materialize(
        merchandise_sales(raw, rules)
        .filter("country IS NOT NULL")
        .groupBy("country", "product_id")
        .agg(
            *named(exact_revenue="sum(revenue)", revenue=REVENUE, units_sold=UNITS_SOLD)
        )
    )
    market_totals = product_totals.groupBy("country").agg(
        *named(market_revenue="sum(exact_revenue)")
    )
    top_products = top_per_group(
        product_totals, ["country"], [F.desc("revenue"), "product_id"], n
    )
    return with_columns(
        top_products.join(market_totals, "country"),
        market_share=ratio("exact_revenue", "market_revenue"),
    ).select(
        "country", "position", "product_id", "revenue", "units_sold", "market_share"
    )
