"""Source-to-model reconciliation counts. These are informational and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import total

# Maps each completeness check to the predicate for the cleaned lines it counts.
SOURCE_CHECKS = {
    "source_rows": "true",
    "missing_customer_rows": "customer_id IS NULL",
    "missing_description_rows": "description IS NULL",
    "zero_or_negative_price_rows": "unit_price <= 0",
    "cancelled_invoice_rows": "is_cancelled",
}
SOURCE_COUNTS = {
    check: f"count_if({predicate})" for check, predicate in SOURCE_CHECKS.items()
}
CHECKS = [
    *SOURCE_CHECKS,
    "modeled_fact_rows",
    "orphan_customer_keys",
    "orphan_product_keys",
]

# Sort key that puts the mart's rows in ``CHECKS`` order.
CHECK_ORDER = f"find_in_set(check_name, '{','.join(CHECKS)}')"


def data_quality(
    raw: DataFrame,
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the eight checks as rows of ``check_name`` and ``check_value``."""
    stack_args = ", ".join(f"'{check}', CAST({check} AS DOUBLE)" for check in CHECKS)
    counts = check_counts(raw, fact, customers, products, counted=counted)
    return counts.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check_name, check_value)"
    )


def check_counts(
    raw: DataFrame,
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the eight checks as columns, overall or per group.

    A null product code counts as an orphan key, but a null customer id does not. To avoid scanning
    ``raw``, pass its precomputed ``SOURCE_COUNTS`` as ``counted``, at the same or a finer grain.
    """
    counted = counted or raw.groupBy(*group_cols).agg(*named(**SOURCE_COUNTS))
    key_checks = named(
        modeled_fact_rows="if(is_product, lines, 0)",
        orphan_customer_keys="if(is_product OR key IS NULL, 0, orphans)",
        orphan_product_keys="if(is_product, orphans, 0)",
    )
    parts = [
        counted.select(*group_cols, *SOURCE_COUNTS),
        _count_lines_and_orphans(fact, customers, products, group_cols).select(
            *group_cols, *key_checks
        ),
    ]
    return (
        union_all(parts)
        .groupBy(*group_cols)
        .agg(*named(**{check: total(check) for check in CHECKS}))
    )


def _count_lines_and_orphans(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Count ``lines`` and ``orphans`` per customer key and product key in a single scan.

    Aggregating before the join avoids skew from hot keys.
    """
    stack_expr = (
        "stack(2, false, string(customer_id), true, product_id) AS (is_product, key)"
    )
    key_counts = fact.selectExpr(*group_cols, stack_expr).groupBy(
        *group_cols, "is_product", "key"
    )
    key_counts = key_counts.agg(*named(lines="count(*)"))
    dimension_keys = [
        customers.select(
            *named(is_product="false", key="string(customer_id)", known="true")
        ),
        products.select(*named(is_product="true", key="product_id", known="true")),
    ]
    joined = key_counts.join(union_all(dimension_keys), ["is_product", "key"], "left")
    return with_columns(joined, orphans="if(known, 0, lines)")
