"""Return rates by month and product, and matching of returns to sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.dates import day_diff, month_start
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import exact_units, round_money, ratio, total, round_units
from tillbook.model.lines import HAS_CUSTOMER, fact_lines, sales, sales_and_returns
from tillbook.operators.joins import join_lookup
from tillbook.operators.timeline import totals_as_of
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import stage

PURCHASE_KEY = ["customer_id", "product_id"]
HAS_PURCHASE_KEY = f"{HAS_CUSTOMER} AND product_id IS NOT NULL"

_TOTAL_SOLD = total("revenue")
_TOTAL_RETURNED = total("returned")


def monthly_returns(lines: DataFrame) -> DataFrame:
    """Compare each month's sales with its cancellations and returns, regardless of original sale date."""
    return (
        sales_and_returns(lines)
        .groupBy("month")
        .agg(
            *named(
                revenue=round_money(_TOTAL_SOLD),
                return_value=round_money(_TOTAL_RETURNED),
                net_revenue=round_money(f"{_TOTAL_SOLD} - {_TOTAL_RETURNED}"),
                return_value_rate=ratio(_TOTAL_RETURNED, _TOTAL_SOLD),
                return_lines="count_if(is_return)",
                cancelled_invoices="count(DISTINCT if(is_cancelled, invoice_id, NULL))",
            )
        )
    )


def product_return_rates(
    lines: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate sales and returns per merchandise product. The return rate may exceed 1."""
    return (
        sales_and_returns(lines)
        .filter(rules.is_merchandise)
        .groupBy("product_id")
        .agg(
            *named(
                units_sold=round_units(total("units")),
                revenue=round_money(_TOTAL_SOLD),
                units_returned=round_units(
                    total(exact_units("if(quantity < 0, -quantity, NULL)"))
                ),
                return_value=round_money(_TOTAL_RETURNED),
                returning_customers="count(DISTINCT if(is_return, customer_id, NULL))",
                return_value_rate=ratio(_TOTAL_RETURNED, _TOTAL_SOLD),
            )
        )
    )


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before the return.

    Unmatched returns are kept. Ties are broken by the highest invoice ID, then the highest price.
    The as-of lookup only includes purchases for customer-product pairs with at least one return.
    """
    return _match_returns_to_sales(lines).select(
        *named(
            return_invoice_id="invoice_id",
            customer_id="customer_id",
            product_id="product_id",
            returned_at="moment",
            quantity=round_units("quantity"),
            sale_invoice_id="sale.invoice_id",
            sold_at="sale.moment",
            sale_unit_price="sale.unit_price",
            days_to_return=day_diff("sale.moment", "moment"),
        )
    )


def returns_by_sale_month(
    lines: DataFrame, within_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute return rates by sale month and time to return, for sizing a returns reserve.

    Returns are attributed to the month of their matched sale, and unmatched returns are excluded.
    Rates for recent months are understated because their returns are still incomplete.
    """
    monthly_sales = (
        sales(lines)
        .groupBy(*named(sale_month="month"))
        .agg(*named(revenue="sum(revenue)"))
    )
    attribution_columns = named(
        sale_month=month_start("sale.moment"), days=day_diff("sale.moment", "moment")
    )
    matched_returns = (
        _match_returns_to_sales(lines)
        .filter("sale IS NOT NULL")
        .select(*attribution_columns, "returned")
    )
    early_return_rates = {
        f"rate_within_{days}d": ratio(
            total(f"if(days <= {days}, returned, NULL)"), _TOTAL_SOLD
        )
        for days in within_days
    }
    return (
        union_all([monthly_sales, matched_returns])
        .groupBy("sale_month")
        .agg(
            *named(
                revenue=round_money(_TOTAL_SOLD),
                return_lines="count(days)",
                return_value=round_money(_TOTAL_RETURNED),
                **early_return_rates,
                return_value_rate=ratio(_TOTAL_RETURNED, _TOTAL_SOLD),
            )
        )
    )


def _match_returns_to_sales(lines: DataFrame) -> DataFrame:
    lines = with_columns(fact_lines(lines), moment="invoice_date")
    return_columns = ("moment", "invoice_id", "quantity", "returned")
    returns = stage(lines.filter("is_return").select(*PURCHASE_KEY, *return_columns))
    matchable_returns = returns.filter(HAS_PURCHASE_KEY)
    purchases = lines.filter(f"is_sale AND {HAS_PURCHASE_KEY}").select(
        *PURCHASE_KEY, "moment", *named(sale="struct(moment, invoice_id, unit_price)")
    )
    return_keys = matchable_returns.select(PURCHASE_KEY).distinct()
    candidate_purchases = join_lookup(purchases, return_keys, PURCHASE_KEY, "left_semi")
    matches = totals_as_of(
        candidate_purchases, matchable_returns, PURCHASE_KEY, {"sale": "max"}
    )
    return join_lookup(returns, matches, [*PURCHASE_KEY, "moment"], "left")
