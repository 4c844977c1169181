"""Sales trends over time.

Window functions here run over one row per day or month, so the date range bounds their size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_sequence, year_month
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import exact, round_money, ratio, total
from tillbook.marts.measures import ORDERS, REVENUE, UNITS_SOLD, aggregate_orders
from tillbook.model.lines import HAS_CUSTOMER, merchandise_sales, sales
from tillbook.operators.partitioning import spread
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import materialize, stage

UNKNOWN = "Unknown"
ALL = "All"

_CUBE_DIMENSION_BITS = {"month": 4, "country": 2, "product_type": 1}


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Compute each month's revenue growth relative to the previous month with sales."""
    lagged = with_columns(
        monthly, previous=f"lag({exact('revenue')}) OVER (ORDER BY month)"
    )
    growth_cols = named(revenue_mom=ratio(f"{exact('revenue')} - previous", "previous"))
    return lagged.select(
        "month", "revenue", "orders", "average_order_value", *growth_cols
    )


def peak_months(monthly: DataFrame, n: int = 4) -> DataFrame:
    """Return the top ``n`` months by revenue, breaking ties by earliest month."""
    return monthly.orderBy(F.desc("revenue"), "month").limit(n)


def like_for_like_growth(raw: DataFrame) -> DataFrame:
    """Compute year-over-year growth by country and month.

    Partial months would distort the comparison, so both months must fall entirely between the
    first and last sale dates.
    """
    monthly = materialize(
        sales(raw)
        .groupBy("country", "month")
        .agg(
            *named(
                revenue="sum(revenue)", orders=ORDERS, first="min(day)", last="max(day)"
            )
        )
    )
    date_range = monthly.selectExpr(
        "struct(min(first) AS first, max(last) AS last)"
    ).scalar()
    periods_expr = (
        "stack(2, month, true, add_months(month, 12), false) AS (month, is_current)"
    )
    comparable_months = (
        monthly.filter("country IS NOT NULL")
        .selectExpr("country", "revenue", "orders", periods_expr)
        .withColumn("covered", date_range)
        .filter(
            "add_months(month, -12) >= covered.first AND last_day(month) <= covered.last"
        )
    )
    current = total("if(is_current, revenue, 0)")
    prior = total("if(is_current, 0, revenue)")
    return comparable_months.groupBy("country", "month").agg(
        *named(
            revenue=round_money(current),
            prior_revenue=round_money(prior),
            orders=total("if(is_current, orders, 0)"),
            prior_orders=total("if(is_current, 0, orders)"),
            revenue_yoy=ratio(f"{current} - {prior}", prior),
        )
    )


def rolling_daily_performance(lines: DataFrame, days: int = 28) -> DataFrame:
    """Compute daily sales, with rolling revenue and distinct customers over the trailing ``days``.

    A customer is active from a purchase until the window expires or they buy again. Emitting +1 at
    the start of each interval and -1 at its end turns the exact distinct count into a running sum,
    which avoids exploding each purchase into every window.
    """
    orders = stage(aggregate_orders(sales(lines), ["day"]).drop("units"))
    daily = materialize(
        orders.groupBy("day").agg(*named(revenue="sum(revenue)", orders=ORDERS))
    )
    next_purchase = "lead(day) OVER (PARTITION BY customer_id ORDER BY day)"
    active_intervals = with_columns(
        orders.filter(HAS_CUSTOMER).select("customer_id", "day").distinct(),
        ends=f"least(date_add(day, {days}), {next_purchase})",
    )
    deltas = active_intervals.selectExpr("stack(2, day, 1, ends, -1) AS (day, step)")
    calendar = daily.agg(*named(first="min(day)", last="max(day)")).selectExpr(
        f"explode({day_sequence('first', 'last')}) AS day", "true AS in_calendar"
    )
    gap_filled = (
        union_all([calendar, daily, deltas])
        .groupBy("day")
        .agg(
            *named(
                **{column: total(column) for column in ("revenue", "orders", "step")}
            ),
            *named(in_calendar="bool_or(in_calendar)"),
        )
    )
    rolling_revenue = f"sum(revenue) OVER (ORDER BY day ROWS {days - 1} PRECEDING)"
    return gap_filled.filter("in_calendar").selectExpr(
        "day AS calendar_date",
        f"{round_money('revenue')} AS revenue",
        "orders",
        f"{round_money(rolling_revenue)} AS revenue_{days}d",
        f"sum(step) OVER (ORDER BY day) AS active_customers_{days}d",
    )


def sales_cube(raw: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Compute exact sales measures for every grouping set of month, country and product type.

    ``cube`` with two distinct counts would shuffle up to 24 copies of each line. Instead, lines are
    aggregated to orders once and exploded only after the last large shuffle. ``rollup_level`` is a
    bitmask of the rolled-up dimensions: 4 for month, 2 for country and 1 for product type.
    """
    dimension_cols = named(
        country=f"coalesce(country, '{UNKNOWN}')",
        product_type=f"if(product_id IS NULL, '{UNKNOWN}', {rules.product_type})",
    )
    orders = stage(aggregate_orders(sales(raw), ["month", *dimension_cols]))
    sums = orders.groupBy(*_CUBE_DIMENSION_BITS).agg(
        *named(revenue="sum(revenue)", units="sum(units)")
    )
    estimated_rows = orders.count() * 2 ** len(_CUBE_DIMENSION_BITS)
    measure_dfs = [
        _explode_rollup_levels(sums),
        _deduplicate_per_subtotal(orders, "invoice_id", estimated_rows),
        _deduplicate_per_subtotal(orders, "customer_id", estimated_rows),
    ]
    totals = (
        union_all(measure_dfs)
        .groupBy("rollup_level", *_CUBE_DIMENSION_BITS)
        .agg(
            *named(
                revenue=REVENUE,
                units_sold=UNITS_SOLD,
                orders="count(invoice_id)",
                customers="count(customer_id)",
            )
        )
    )
    labelled = with_columns(totals, month=year_month("month")).withColumnRenamed(
        "month", "year_month"
    )
    return labelled.fillna(ALL)


def _explode_rollup_levels(df: DataFrame) -> DataFrame:
    dimension_exprs = {
        dim: f"if((rollup_level & {bit}) = 0, {dim}, NULL)"
        for dim, bit in _CUBE_DIMENSION_BITS.items()
    }
    return with_columns(
        with_columns(df, rollup_level="explode(sequence(0, 7))"), **dimension_exprs
    )


def _deduplicate_per_subtotal(
    orders: DataFrame, key: str, estimated_rows: int
) -> DataFrame:
    """Deduplicate ``key`` per subtotal, partitioning by it first so exploded rows need no shuffle."""
    partitioned = spread(
        orders.select(*_CUBE_DIMENSION_BITS, key).distinct(), [key], estimated_rows
    )
    return _explode_rollup_levels(partitioned).distinct()


def revenue_bridge(lines: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Decompose the change in merchandise revenue between consecutive calendar months.

    Products sold in both months contribute a ``volume_effect`` (the change in units at the prior
    average price) and a ``price_effect`` (the remainder). Other products count as ``introduced``
    or ``dropped``. The four effects sum to the change in revenue, up to rounding.
    """
    monthly = materialize(
        merchandise_sales(lines, rules)
        .groupBy("product_id", "month")
        .agg(*named(revenue="sum(revenue)", units="sum(units)"))
    )
    prior_cols = named(
        month="add_months(month, 1)", prior="revenue", prior_units="units"
    )
    month_range = monthly.selectExpr(
        "struct(min(month) AS first, max(month) AS last)"
    ).scalar()
    sum_exprs = {
        name: f"sum({name})" for name in ("revenue", "units", "prior", "prior_units")
    }
    products = (
        union_all([monthly, monthly.select("product_id", *prior_cols)])
        .groupBy("product_id", "month")
        .agg(*named(**sum_exprs))
        .withColumn("span", month_range)
        .filter("month > span.first AND month <= span.last")
    )
    revenue_at_prior_price = exact(
        "try_divide(double(prior) * double(units), double(prior_units))"
    )
    return products.groupBy("month").agg(
        *named(
            prior_revenue=round_money(total("prior")),
            volume_effect=round_money(total(f"{revenue_at_prior_price} - prior")),
            price_effect=round_money(total(f"revenue - {revenue_at_prior_price}")),
            introduced=round_money(total("if(prior IS NULL, revenue, 0)")),
            dropped=round_money(total("if(revenue IS NULL, -prior, 0)")),
            revenue=round_money(total("revenue")),
        )
    )


def trading_hours_profile(lines: DataFrame) -> DataFrame:
    """Aggregate sales by weekday and hour, including single-day peaks, for shift planning."""
    by_hour = sales(lines).groupBy("day", *named(hour="hour(invoice_date)"))
    return (
        by_hour.agg(*named(orders=ORDERS, lines="count(*)", revenue="sum(revenue)"))
        .groupBy(*named(weekday_number="weekday(day) + 1"), "hour")
        .agg(
            *named(
                trading_days="count(*)",
                orders="sum(orders)",
                sale_lines="sum(lines)",
                revenue=REVENUE,
                peak_orders="max(orders)",
                peak_sale_lines="max(lines)",
            )
        )
    )
