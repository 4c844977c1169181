"""Customer retention, repurchase timing and lifetime value.

Window partitions hold one row per day or month, so their size is bounded by the date range.
"""

from pyspark.sql import DataFrame

from tillbook.functions.dates import day_diff, month_sequence, month_diff, year_month
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import round_money, money_per, ratio, total
from tillbook.marts.rfm import prepare_rfm_lines, with_recency
from tillbook.model.lines import HAS_CUSTOMER, customer_sales, sales_and_returns
from tillbook.storage.scratch import materialize

EARLY_MONTHS = 6
MAX_HORIZON = 12


def early_retention(retention: DataFrame, horizon: int = EARLY_MONTHS) -> DataFrame:
    """Filter ``cohort_retention`` to months 0 through ``horizon`` of each cohort."""
    return retention.filter(f"cohort_index <= {horizon}").drop("order_month")


def weighted_retention(retention: DataFrame, horizon: int = EARLY_MONTHS) -> DataFrame:
    """Compute retention across all cohorts, weighted by cohort size.

    A cohort with no active customers in a month has no row and is excluded from that month's
    denominator, so sparse cohorts give a higher rate than they would with zero-filled gaps.
    """
    rate = named(weighted_retention=ratio("sum(active_customers)", "sum(cohort_size)"))
    return early_retention(retention, horizon).groupBy("cohort_index").agg(*rate)


def retention_matrix(retention: DataFrame, horizon: int = MAX_HORIZON) -> DataFrame:
    """Pivot each cohort's rates into ``month_<n>`` columns, null for months without purchases."""
    return retention.groupBy("cohort_month").agg(
        *named(**_rate_columns(horizon, horizon))
    )


def retention_window(retention: DataFrame, horizon: int = EARLY_MONTHS) -> DataFrame:
    """Return the retention matrix with cohort labels for a heat map.

    ``max_horizon`` is the highest cohort index with data, capped at ``MAX_HORIZON``.
    """
    rate_columns = _rate_columns(horizon, MAX_HORIZON)
    matrix = retention.groupBy("cohort_month").agg(
        *named(oldest="max(cohort_index)", **rate_columns)
    )
    return matrix.select(
        *named(
            cohort=year_month("cohort_month"),
            max_horizon=f"CAST(least(max(oldest) OVER (), {MAX_HORIZON}) AS INT)",
        ),
        *rate_columns,
    )


def _rate_columns(horizon: int, max_index: int) -> dict[str, str]:
    return {
        f"month_{index}": "max(retention_rate) "
        f"FILTER (WHERE cohort_index = {index} AND cohort_index <= {max_index})"
        for index in range(horizon + 1)
    }


def customer_lifecycle_by_month(lines: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month.

    Lapsed customers purchased in the previous month but not in the current one.
    """
    month_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    customer_months = with_columns(
        customer_sales(lines)
        .groupBy("customer_id", "month")
        .agg(*named(revenue="sum(revenue)")),
        previous=f"lag(month) {month_window}",
    )
    count_aggs = {
        "new_customers": "count_if(previous IS NULL)",
        "retained_customers": "count_if(add_months(previous, 1) = month)",
        "reactivated_customers": "count_if(add_months(previous, 1) < month)",
    }
    revenue_aggs = {
        "new_revenue": round_money(total("if(previous IS NULL, revenue, 0)")),
        "returning_revenue": round_money(total("if(previous IS NULL, 0, revenue)")),
    }
    monthly_totals = with_columns(
        customer_months.groupBy("month").agg(*named(**count_aggs, **revenue_aggs)),
        quiet_until="coalesce(add_months(lead(month) OVER (ORDER BY month), -1), month)",
    )
    # Zero-fill gaps by exploding each row over the months without sales that follow it.
    gap_filled = with_columns(
        monthly_totals.selectExpr(
            "*", f"explode({month_sequence('month', 'quiet_until')}) AS shown"
        ),
        **{
            column: f"if(shown = month, {column}, 0)"
            for column in [*count_aggs, *revenue_aggs]
        },
        month="shown",
    )
    lapsed_count = f"lag({' + '.join(count_aggs)}, 1, 0) OVER (ORDER BY month) - retained_customers"
    return gap_filled.select(
        "month", *count_aggs, *named(lapsed_customers=lapsed_count), *revenue_aggs
    )


def cohort_lifetime_value(lines: DataFrame) -> DataFrame:
    """Compute cumulative revenue net of returns per acquired customer, by cohort and age in months.

    Returns from before a customer's cohort month are ignored.
    """
    amount_aggs = {"revenue": total("revenue"), "returned": total("returned")}
    customer_months = with_columns(
        sales_and_returns(lines)
        .filter(HAS_CUSTOMER)
        .groupBy("customer_id", "month")
        .agg(*named(**amount_aggs, bought="bool_or(is_sale)")),
        cohort_month="min(if(bought, month, NULL)) OVER (PARTITION BY customer_id)",
    )
    cohort_activity = materialize(
        customer_months.filter("month >= cohort_month")
        .groupBy("cohort_month", "month")
        .agg(*named(**amount_aggs, joined="count_if(month = cohort_month)"))
    )
    month_spine = (
        cohort_activity.filter("month = cohort_month")
        .withColumn("final_month", cohort_activity.selectExpr("max(month)").scalar())
        .selectExpr(
            "cohort_month",
            f"explode({month_sequence('month', 'final_month')}) AS month",
        )
    )
    gap_filled = union_all([cohort_activity, month_spine]).groupBy(
        "cohort_month", "month"
    )
    month_window = "OVER (PARTITION BY cohort_month ORDER BY month)"
    cumulative = with_columns(
        gap_filled.agg(*named(**amount_aggs, joined=total("joined"))),
        cohort_size=f"sum(joined) {month_window}",
        net=f"sum(revenue - returned) {month_window}",
    )
    return cumulative.select(
        "cohort_month",
        *named(
            cohort_index=month_diff("cohort_month", "month"),
            cohort_size="cohort_size",
            revenue=round_money("revenue"),
            return_value=round_money("returned"),
            cumulative_net_per_customer=money_per("net", "cohort_size"),
        ),
    )


def second_purchase_curve(lines: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative repurchase rate by days since first purchase.

    Customers without a second purchase day are right-censored at the end of the observation period.
    """
    purchase_days = prepare_rfm_lines(lines).select("customer_id", "day").distinct()
    day_window = "OVER (PARTITION BY customer_id ORDER BY day)"
    # Keep all anonymous purchase days, since any of them may end the observation period.
    purchase_intervals = materialize(
        with_columns(
            purchase_days,
            purchase_no=f"row_number() {day_window}",
            next_day=f"lead(day) {day_window}",
        )
        .groupBy("day", "next_day")
        .agg(*named(buyers=f"count_if({HAS_CUSTOMER} AND purchase_no = 1)"))
    )
    durations = (
        purchase_intervals.withColumn(
            "final_day", purchase_intervals.selectExpr("max(day)").scalar()
        )
        .groupBy(*named(days=day_diff("day", "coalesce(next_day, final_day)")))
        .agg(
            *named(
                buyers="sum(buyers)", repurchased="sum(if(next_day IS NULL, 0, buyers))"
            )
        )
    )
    risk_table = with_columns(
        durations, still_waiting="sum(buyers) OVER (ORDER BY days DESC)"
    )
    survival_probability = (
        "exp(sum(ln(1 - repurchased / still_waiting)) OVER (ORDER BY days))"
    )
    return risk_table.filter("repurchased > 0").select(
        "days",
        "still_waiting",
        "repurchased",
        *named(
            share_repurchased=f"if(repurchased = still_waiting, 1D, 1 - {survival_probability})"
        ),
    )


def overdue_buyers(
    lines: DataFrame, min_purchase_days: int = 4, factor: int = 2
) -> DataFrame:
    """Return regular customers inactive for more than ``factor`` times their median purchase gap.

    Recency quintiles rank customers against each other, so a weekly customer inactive for a month
    still scores as recent. This uses each customer's own purchase frequency as the baseline.
    """
    previous_day = "lag(day) OVER (PARTITION BY customer_id ORDER BY day)"
    daily_sales = (
        prepare_rfm_lines(lines)
        .groupBy("customer_id", "day")
        .agg(*named(revenue="sum(revenue)"))
    )
    customers = materialize(
        with_columns(daily_sales, gap=day_diff(previous_day, "day"))
        .groupBy("customer_id")
        .agg(
            *named(
                monetary_value=round_money("sum(revenue)"),
                purchase_days="count(*)",
                median_gap_days="median(gap)",
                last_sale_date="max(day)",
            )
        )
    )
    return with_recency(customers).filter(
        f"purchase_days >= {min_purchase_days} AND recency_days > {factor} * median_gap_days"
    )
