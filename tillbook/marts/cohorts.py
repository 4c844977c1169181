"""Acquisition cohorts: customers grouped by the month of their first purchase."""

from pyspark.sql import DataFrame

from tillbook.functions.dates import month_diff
from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import ratio
from tillbook.model.lines import customer_sales


def active_months(sales: DataFrame) -> DataFrame:
    """Return distinct (customer, ``order_month``) pairs from ``customer_sales`` or its summary."""
    return sales.selectExpr("customer_id", "month AS order_month").distinct()


def with_cohort(months: DataFrame) -> DataFrame:
    """Add each customer's first month to ``active_months`` as ``cohort_month``.

    Each window partition holds at most one row per calendar month.
    """
    return with_columns(
        months, cohort_month="min(order_month) OVER (PARTITION BY customer_id)"
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Return each customer's active months and cohort, ignoring returns and zero-price lines."""
    return with_cohort(active_months(customer_sales(lines)))


def cohort_retention(cohorts: DataFrame) -> DataFrame:
    """Compute monthly retention per cohort. Months with no active customers are omitted."""
    counts = cohorts.groupBy("cohort_month", "order_month").agg(
        *named(active_customers="count(*)")
    )
    return retention_rates(counts)


def retention_rates(counts: DataFrame) -> DataFrame:
    """Build the retention mart from ``active_customers`` counts per cohort and month.

    Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    """
    counts_with_size = counts.select(
        "cohort_month",
        "order_month",
        *named(
            cohort_index=month_diff("cohort_month", "order_month"),
            cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)",
        ),
        "active_customers",
    )
    return with_columns(
        counts_with_size, retention_rate=ratio("active_customers", "cohort_size")
    )
