"""Product rankings, demand patterns, discounts and description history."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import to_day, month_diff
from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import exact, exact_line_value, round_money, ratio, total
from tillbook.marts.measures import REVENUE, UNITS_SOLD
from tillbook.model.lines import HAS_CUSTOMER, merchandise_sales
from tillbook.model.star import median_prices
from tillbook.operators.joins import join_lookup
from tillbook.operators.ranking import with_running_sum
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import materialize, stage


def top_products(products: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` ``product_performance`` rows by revenue, then product ID ascending."""
    return products.orderBy(F.desc("revenue"), "product_id").limit(n)


def product_pareto(products: DataFrame, share: float = 0.8) -> DataFrame:
    """Return the top products whose cumulative share of merchandise revenue is at most ``share``.

    The product that exceeds the threshold is excluded, so the result can be empty.
    """
    numerator, denominator = Decimal(str(share)).as_integer_ratio()
    sort_order = [F.desc("revenue"), "product_id"]
    return (
        with_running_sum(products, exact("revenue"), sort_order)
        .filter(
            f"grand_total > 0 AND running_sum * {denominator} <= grand_total * {numerator}"
        )
        .select(
            *products.columns,
            *named(
                cumulative_revenue_share="double(running_sum) / double(grand_total)"
            ),
        )
    )


def product_stock_classes(
    lines: DataFrame, rules: TradingRules = DEFAULT_RULES, min_months: int = 3
) -> DataFrame:
    """Classify merchandise by revenue contribution (ABC) and demand variability (XYZ).

    In descending revenue order, products are A until cumulative revenue reaches 80%, then B until
    95%. ``demand_variation`` is the coefficient of variation of monthly units: X up to 0.5 and Y up
    to 1. It is computed over ``months_listed``, which starts at the product's first sale month and
    includes months without sales. Only complete months between the first and last merchandise sale
    count. The variation is null for products listed for fewer than ``min_months`` months.
    """
    date_bounds = {"first_day": "min(day)", "last_day": "max(day)"}
    monthly_sales = materialize(
        merchandise_sales(lines, rules)
        .groupBy("product_id", "month")
        .agg(*named(revenue="sum(revenue)", units="sum(units)", **date_bounds))
    )
    full_month_range = monthly_sales.selectExpr(
        "(add_months(trunc(min(first_day) - 1, 'month'), 1) AS first, "
        "add_months(trunc(max(last_day) + 1, 'month'), -1) AS last)"
    )
    full_month_filter = "FILTER (WHERE month BETWEEN full.first AND full.last)"
    elapsed_months = month_diff("min(greatest(month, full.first))", "max(full.last)")
    products = (
        monthly_sales.withColumn("full", full_month_range.scalar())
        .groupBy("product_id")
        .agg(
            *named(
                revenue=total("revenue"),
                units=f"double(sum(units) {full_month_filter})",
                squares=f"sum(pow(units, 2)) {full_month_filter}",
                months=f"greatest({elapsed_months} + 1, 0)",
            )
        )
    )
    demand_cv = (
        "round(sqrt(greatest(try_divide(months * squares, units * units) - 1, 0)), 4)"
    )
    ranked = with_columns(
        with_running_sum(products, "revenue", [F.desc("revenue"), "product_id"]),
        variation=f"if(months >= {min_months} AND units > 0, {demand_cv}, NULL)",
    )
    return ranked.select(
        "product_id",
        *named(
            revenue=round_money("revenue"),
            value_class="""CASE
                WHEN 100 * (running_sum - revenue) < 80 * grand_total THEN 'A'
                WHEN 100 * (running_sum - revenue) < 95 * grand_total THEN 'B'
                ELSE 'C'
            END""",
            months_listed="months",
            demand_variation="variation",
            demand_class="""CASE
                WHEN variation <= 0.5 THEN 'X'
                WHEN variation <= 1 THEN 'Y'
                WHEN variation > 1 THEN 'Z'
            END""",
        ),
    )


def product_seasonality(
    lines: DataFrame, season_months: int = 3, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Find each product's peak season and its share of annual units, for inventory planning.

    Uses the twelve months before the latest merchandise sale month, which may be incomplete.
    Seasons can wrap around from the end of that period to its start. ``season_start`` is a month
    (1 to 12) in which the product had sales, with ties broken by the lowest month number.
    """
    monthly_sales = merchandise_sales(lines, rules).groupBy("product_id", "month")
    monthly_sales = materialize(monthly_sales.agg(*named(units="sum(units)")))
    seasons = (
        monthly_sales.withColumn(
            "final_month", monthly_sales.selectExpr("max(month)").scalar()
        )
        .filter(f"{month_diff('month', 'final_month')} BETWEEN 1 AND 12")
        .selectExpr("*", f"explode(sequence(0, {season_months - 1})) AS shift")
        .groupBy("product_id", *named(start="pmod(month(month) - 1 - shift, 12) + 1"))
        .agg(
            *named(in_season="sum(units)", units="sum(units) FILTER (WHERE shift = 0)")
        )
        .filter("units IS NOT NULL")
    )
    return seasons.groupBy("product_id").agg(
        *named(
            units_sold=UNITS_SOLD,
            selling_months="count(*)",
            season_start="min_by(start, (-in_season, start))",
            season_share=ratio("max(in_season)", "sum(units)"),
        )
    )


def monthly_discounts(
    lines: DataFrame, rules: TradingRules = DEFAULT_RULES, min_lines: int = 3
) -> DataFrame:
    """Estimate monthly promotional and volume discounts against inferred list prices.

    The source has no list price, so it is inferred as the product's most frequent price in the
    month, with ties broken by the highest price. Candidates must appear on at least ``min_lines``
    sale lines and be within a factor of 2 of the product's median. If none qualifies, the median is
    used. Products with fewer than ``min_lines`` sale lines overall have no list price.
    ``discount_rate`` is relative to revenue before discounts.
    """
    product_month_key = ["product_id", "month"]
    prices = stage(
        merchandise_sales(lines, rules)
        .groupBy(*product_month_key, "unit_price")
        .agg(*named(lines="count(*)", units="sum(units)", revenue="sum(revenue)"))
    )
    is_candidate = (
        f"lines >= {min_lines} AND unit_price / median_unit_price BETWEEN 0.5 AND 2"
    )
    modal_price = (
        f"max_by(unit_price, (lines, unit_price)) FILTER (WHERE {is_candidate})"
    )
    inferred_prices = (
        join_lookup(prices, median_prices(prices, "lines"), ["product_id"])
        .groupBy(product_month_key)
        .agg(
            *named(
                price=f"coalesce({modal_price}, max(median_unit_price))",
                sales="sum(lines)",
            )
        )
    )
    list_price = (
        f"if(sum(sales) OVER (PARTITION BY product_id) >= {min_lines}, price, NULL)"
    )
    with_list_prices = join_lookup(
        prices,
        inferred_prices.select(*product_month_key, *named(list_price=list_price)),
        product_month_key,
    )
    discount = f"{exact_line_value('(double(units) * list_price)')} - revenue"
    total_discount = total(f"if(unit_price < list_price, {discount}, NULL)")
    return with_list_prices.groupBy("month").agg(
        *named(
            revenue=REVENUE,
            sale_lines="sum(lines)",
            discounted_lines="sum(if(unit_price < list_price, lines, 0))",
            discount_value=round_money(total_discount),
            discount_rate=ratio(total_discount, f"sum(revenue) + {total_discount}"),
        )
    )


def product_repeat_demand(
    lines: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's repeat purchase rate, repeat revenue and median days between purchases.

    Only a purchase on a later day counts as a repeat. Window partitions hold one row per day and
    the median keeps one count per distinct gap, so both are bounded by the date range, even for
    high-volume customers or products.
    """
    day_window = "OVER (PARTITION BY product_id, customer_id ORDER BY day)"
    purchases = with_columns(
        merchandise_sales(lines, rules)
        .filter(HAS_CUSTOMER)
        .groupBy("product_id", "customer_id", "day")
        .agg(*named(revenue="sum(revenue)")),
        gap=f"datediff(day, lag(day) {day_window})",
        purchase_no=f"row_number() {day_window}",
    )
    gap_counts = purchases.groupBy("product_id", "gap").agg(
        *named(
            purchases="count(*)",
            firsts="count_if(purchase_no = 1)",
            seconds="count_if(purchase_no = 2)",
            revenue="sum(revenue) FILTER (WHERE purchase_no > 1)",
        )
    )
    return gap_counts.groupBy("product_id").agg(
        *named(
            buyers="sum(firsts)",
            repeat_buyers="sum(seconds)",
            repeat_rate=ratio("sum(seconds)", "sum(firsts)"),
            repeat_revenue=round_money(total("revenue")),
            median_gap_days="percentile(gap, 0.5, purchases)",
        )
    )


def product_description_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product descriptions.

    Each day uses its most frequent description, with ties broken by the lexicographically greatest.
    Window partitions hold at most one row per day.
    """
    daily_descriptions = (
        raw.filter(
            "product_id IS NOT NULL AND invoice_date IS NOT NULL AND description != ''"
        )
        .groupBy("product_id", *named(day=to_day("invoice_date")), "description")
        .agg(*named(lines="count(*)"))
        .groupBy("product_id", "day")
        .agg(*named(description="max_by(description, (lines, description))"))
    )
    day_window = "OVER (PARTITION BY product_id ORDER BY day)"
    changes = with_columns(
        daily_descriptions,
        day_no=f"row_number() {day_window}",
        all_days="count(*) OVER (PARTITION BY product_id)",
        previous=f"lag(description) {day_window}",
    ).filter("description IS DISTINCT FROM previous")
    return changes.select(
        "product_id",
        *named(
            version_no=f"row_number() {day_window}",
            product_description="description",
            valid_from="day",
            valid_to=f"lead(day) {day_window}",
            observed_days=f"coalesce(lead(day_no) {day_window}, all_days + 1) - day_no",
        ),
    )
