"""Sales marts: overall KPIs and performance by month, country and product."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import (
    AMOUNT_TYPE,
    UNITS_TYPE,
    line_units_parts,
    line_value_parts,
    round_money,
    ratio,
    round_units,
)
from tillbook.marts.measures import (
    AVERAGE_ORDER_VALUE,
    CUSTOMERS,
    ORDERS,
    REVENUE,
    UNITS_SOLD,
    aggregate_orders,
)
from tillbook.model.lines import fact_lines, merchandise_sales, sales
from tillbook.operators.partitioning import spread
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import MART_SCHEMAS, column_names
from tillbook.storage.scratch import materialize


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Compute one row of executive KPIs in a single scan. Returns are reported, not deducted."""
    return kpis_from_facts(fact_lines(lines))


def kpis_from_facts(facts: DataFrame, is_summary: bool = False) -> DataFrame:
    """Compute ``kpi_summary`` from ``fact_lines`` or their pre-aggregated order summary."""
    keys = {
        "invoice_id": "if(is_sale, invoice_id, NULL)",
        "customer_id": "if(is_sale, customer_id, NULL)",
        "sale_day": "if(is_sale, day, NULL)",
    }
    orders = with_columns(facts.filter("is_sale OR is_return"), **keys)
    if not is_summary:
        sums = named(
            revenue="sum(revenue)", units="sum(units)", returned="sum(returned)"
        )
        orders = orders.groupBy(*keys).agg(*sums)
    return orders.agg(
        *named(
            revenue=REVENUE,
            orders=ORDERS,
            customers=CUSTOMERS,
            average_order_value=AVERAGE_ORDER_VALUE,
            units_sold=UNITS_SOLD,
            return_value=round_money("sum(returned)"),
            return_value_rate=ratio("sum(returned)", "sum(revenue)"),
            start_date="min(sale_day)",
            end_date="max(sale_day)",
        )
    )


def monthly_performance(lines: DataFrame) -> DataFrame:
    """Compute sales measures for each calendar month that has sales."""
    return months_from_orders(aggregate_orders(sales(lines), ["month"]))


def months_from_orders(orders: DataFrame) -> DataFrame:
    """Compute ``monthly_performance`` from ``aggregate_orders`` output keyed by month.

    An order may span several rows.
    """
    return orders.groupBy("month").agg(
        *named(
            revenue=REVENUE,
            orders=ORDERS,
            active_customers=CUSTOMERS,
            units_sold=UNITS_SOLD,
            average_order_value=AVERAGE_ORDER_VALUE,
        )
    )


def country_performance(
    raw: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute sales measures per country. Null countries are excluded from rows and shares."""
    return countries_from_orders(aggregate_orders(sales(raw), ["country"]), rules)


def countries_from_orders(
    orders: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``country_performance`` from ``aggregate_orders`` output keyed by country.

    An order may span several rows.
    """
    country_totals = materialize(
        orders.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            *named(
                market_type=rules.market_type,
                revenue="sum(revenue)",
                orders=ORDERS,
                customers=CUSTOMERS,
                average_order_value=AVERAGE_ORDER_VALUE,
            )
        )
    )
    total_revenue = country_totals.selectExpr("sum(revenue)").scalar()
    return with_columns(
        country_totals.withColumn("all_revenue", total_revenue),
        revenue=round_money("revenue"),
        revenue_share=ratio("revenue", "all_revenue"),
    ).drop("all_revenue")


def product_performance(
    lines: DataFrame, products: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute sales measures per merchandise product with positive revenue, in a single scan.

    One line per product and invoice is flagged so that order counts are additive, like the amounts,
    and can be rolled up by customer and then by product. ``products`` can be ``dim_product`` or
    ``product_labels``; it is joined last, when both sides have one row per product.
    """
    sale_lines = spread(merchandise_sales(lines, rules), ["product_id", "invoice_id"])
    is_first = "row_number() OVER (PARTITION BY invoice_id, product_id ORDER BY customer_id) = 1"
    value = line_value_parts("sales_revenue")
    quantity = line_units_parts("quantity")
    sums = value.summed().columns("revenue") | quantity.summed().columns("units")
    revenue = value.carried("revenue").summed().joined(AMOUNT_TYPE)
    totals = (
        with_columns(sale_lines, is_first=is_first)
        .groupBy("product_id", "customer_id")
        .agg(*named(**sums, orders="count_if(is_first)"))
        .groupBy("product_id")
        .agg(
            *named(
                units_sold=round_units(
                    quantity.carried("units").summed().joined(UNITS_TYPE)
                ),
                revenue=round_money(revenue),
                orders="sum(orders)",
                customers="count(customer_id)",
                earns=f"{revenue} > 0",
            )
        )
    )
    enriched = totals.filter("earns").join(products, "product_id")
    return enriched.select(column_names(MART_SCHEMAS["product_performance"]))
