"""Market profitability and price elasticity of demand."""

from pyspark.sql import DataFrame

from tillbook.analyses.audits import flag_price_outliers
from tillbook.functions.cells import finite_or_null
from tillbook.functions.dates import to_day
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import (
    exact_line_value,
    exact_multiple,
    exact_units,
    round_money,
    money_per,
    total,
)
from tillbook.model.lines import HAS_CUSTOMER, sales
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import spread
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.timeline import totals_as_of
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import stage


def market_profitability(
    raw: DataFrame,
    costs: DataFrame,
    charges: DataFrame,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each market's margin after product and shipping costs, ignoring returns.

    Each sale uses its product's latest finite, non-negative ``unit_cost`` as of the sale time, with
    ties broken by the highest ``cost_id``. An invoice's finite carrier ``charges`` are allocated to
    its sales in proportion to revenue. Missing costs are treated as 0 and reported through
    ``uncosted_revenue`` and ``unbilled_orders``.
    """
    components = union_all(
        [_goods_costs(sales(raw), costs), _allocate_shipping_costs(sales(raw), charges)]
    )
    total_cost = f"{total('product_cost')} + {total('shipping_cost')}"
    margin = f"double(sum(revenue)) - double({total_cost})"
    markets = components.filter("country IS NOT NULL").groupBy("country")
    return markets.agg(
        *named(
            market_type=rules.market_type,
            revenue=round_money("sum(revenue)"),
            orders="count(is_billed)",
            average_order_value=money_per("sum(revenue)", "count(is_billed)"),
            product_cost=f"double({total('product_cost')})",
            shipping_cost=f"double({total('shipping_cost')})",
            margin=margin,
            margin_rate=f"try_divide({margin}, double(sum(revenue)))",
            margin_per_order=f"({margin}) / count(is_billed)",
            uncosted_revenue=f"double({total('uncosted')})",
            unbilled_orders="count_if(NOT is_billed)",
        )
    )


def price_elasticity(raw: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Estimate each product's elasticity as the OLS slope of log weekly units on log median price.

    Anonymous sales and price outliers are excluded. Only complete Monday-to-Sunday weeks within the
    date range of the remaining sales are used. The slope and its standard error are null for
    products with fewer than 3 such weeks or no variation in weekly median price.
    """
    eligible_sales = flag_price_outliers(raw, rules=rules).filter(
        f"{HAS_CUSTOMER} AND NOT is_outlier"
    )
    group_keys = named(
        week="trunc(day, 'week')", price=f"{exact_line_value('unit_price')} * 1000000"
    )
    weekday_bounds = named(first="min(weekday(day))", last="max(weekday(day))")
    prices = eligible_sales.groupBy("product_id", *group_keys).agg(
        *named(lines="count(*)", units="sum(units)"), *weekday_bounds
    )
    prices = stage(_with_week_totals(prices))
    date_range = prices.selectExpr(
        "(min(week + first) AS first, max(week + last) AS last)"
    ).scalar()
    prices = prices.withColumn("span", date_range).filter(
        "week >= span.first AND week + 6 <= span.last"
    )

    # Shuffling a product's weekly rows moves less data than every task's partial regression sums.
    weekly_sales = spread(_weekly_medians(prices).drop("week"), ["product_id"])
    # Subtract the minimum to preserve precision for near-equal prices in any summation order.
    min_log_price = "min(ln(price)) OVER (PARTITION BY product_id)"
    weekly_sales = with_columns(weekly_sales, log_price=f"ln(price) - {min_log_price}")
    slope, sxx, sxy = (
        f"regr_{stat}(ln(units), log_price)" for stat in ("slope", "sxx", "sxy")
    )
    residual_ss = f"greatest(regr_syy(ln(units), log_price) - {slope} * {sxy}, 0)"
    standard_error = f"sqrt(try_divide({residual_ss}, (count(*) - 2) * {sxx}))"
    estimates = {"elasticity": slope, "standard_error": standard_error}
    can_fit = "count(*) >= 3 AND min(price) < max(price)"
    return weekly_sales.groupBy("product_id").agg(
        *named(weeks="count(*)"),
        *named(
            **{
                name: f"if({can_fit}, round({sql}, 4), NULL)"
                for name, sql in estimates.items()
            }
        ),
    )


def _with_week_totals(prices: DataFrame) -> DataFrame:
    """Replace ``units`` with the weekly total and flag any price on over half of the week's lines.

    Each window partition holds one row per distinct price for a product and week, not per line.
    """
    week_window = "OVER (PARTITION BY product_id, week)"
    return with_columns(
        prices,
        units=f"double(sum(units) {week_window})",
        is_majority=f"2 * lines > sum(lines) {week_window}",
        has_majority=f"2 * max(lines) {week_window} > sum(lines) {week_window}",
    )


def _weekly_medians(prices: DataFrame) -> DataFrame:
    """Return the median price per product and week.

    A majority price is always the median, so weeks that have one skip the percentile ranking.
    """
    group_keys = ["product_id", "week", "units"]
    majority_prices = prices.filter("is_majority").select(
        *group_keys, *named(price="double(price)")
    )
    mixed_prices = prices.filter("NOT has_majority")
    return union_all(
        [
            majority_prices,
            exact_percentiles(
                mixed_prices, group_keys, "price", {"price": 0.5}, "lines"
            ),
        ]
    )


def _goods_costs(sale_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute cost of goods sold with an as-of lookup, avoiding a join to the full cost history."""
    valid_costs = costs.filter(f"{finite_or_null('unit_cost')} >= 0").dropna(
        subset=["stock_code", "valid_from"]
    )
    cost_struct = "(valid_from, cost_id, unit_cost)"
    cost_history = valid_costs.select(
        *named(product_id="stock_code", moment="valid_from", cost=cost_struct)
    )
    sale_totals = sale_lines.groupBy(
        "country", "product_id", *named(moment="invoice_date")
    )
    sale_totals = sale_totals.agg(
        *named(units="double(sum(units))", worth="sum(revenue)")
    )
    # Count equal quantities instead of summing them, so each timestamp's cost is rounded separately.
    sale_groups = _coarsen_lookup_timestamps(sale_totals, cost_history).groupBy(
        "country", "product_id", "moment", "units"
    )
    sale_groups = stage(sale_groups.agg(*named(copies="count(*)", worth="sum(worth)")))
    effective_costs = totals_as_of(
        cost_history, sale_groups, ["product_id"], {"cost": "max"}
    )
    effective_costs = effective_costs.select("product_id", "moment", "cost.unit_cost")
    return join_lookup(
        sale_groups, effective_costs, ["product_id", "moment"], "left"
    ).select(
        "country",
        *named(
            product_cost=exact_multiple("units * unit_cost", "copies"),
            uncosted="if(unit_cost IS NULL, worth, NULL)",
        ),
    )


def _coarsen_lookup_timestamps(
    sale_totals: DataFrame, cost_history: DataFrame
) -> DataFrame:
    """Round each ``moment`` down to a timestamp with the same cost to reduce distinct lookup keys.

    Timestamps before a product's first cost change in a quarter map to the quarter start. Those at
    or after its last change in the quarter map to that change. Those in between are unchanged.
    """
    quarter = f"trunc({to_day('moment')}, 'quarter')"
    change_bounds = cost_history.groupBy("product_id", *named(quarter=quarter)).agg(
        *named(first_change="min(moment)", last_change="max(moment)")
    )
    # A shuffle hash join avoids sorting the sales. Each task holds only its partition of the build
    # side, which has one row per join key.
    sales_with_bounds = with_columns(sale_totals, quarter=quarter).join(
        change_bounds.hint("shuffle_hash"), ["product_id", "quarter"], "left"
    )
    lookup_timestamp = """CASE
        WHEN moment >= last_change THEN last_change
        WHEN moment >= first_change THEN moment
        ELSE CAST(quarter AS TIMESTAMP_NTZ) END"""
    return with_columns(sales_with_bounds, moment=lookup_timestamp)


def _allocate_shipping_costs(sale_lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Allocate shipping charges by revenue share, returning one row per invoice and country.

    Each window partition holds one row per country on an invoice, not per line.
    """
    invoice_charges = charges.select(
        "charge_id", *named(invoice_id="invoice_no", amount=finite_or_null("amount"))
    )
    invoice_charges = invoice_charges.dropna().distinct().groupBy("invoice_id")
    invoice_charges = invoice_charges.agg(
        *named(billed=f"sum({exact_units('amount')})")
    )
    orders = sale_lines.groupBy("invoice_id", "country").agg(
        *named(revenue="sum(revenue)")
    )
    revenue_share = "try_divide(double(revenue), double(sum(revenue) OVER (PARTITION BY invoice_id)))"
    order_shares = with_columns(
        orders.join(invoice_charges, "invoice_id", "left"), share=revenue_share
    )
    return order_shares.select(
        "country",
        "revenue",
        *named(
            shipping_cost=exact_units("double(billed) * share"),
            is_billed="billed IS NOT NULL",
        ),
    )
