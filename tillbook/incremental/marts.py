"""Incremental refresh of the monthly and cohort marts from new and late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import AMOUNT_TYPE, UNITS_TYPE
from tillbook.incremental.base import INITIAL_LOAD, IncrementalRefresh
from tillbook.marts.cohorts import active_months, retention_rates
from tillbook.marts.measures import aggregate_orders
from tillbook.marts.sales import months_from_orders
from tillbook.model.lines import customer_sales, sales
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import MART_SCHEMAS, STAR_SCHEMAS
from tillbook.storage.scratch import stage
from tillbook.storage.tables import AppendTable, ClusteredTable, KeyedTable

_ORDERS_SCHEMA = f"invoice_id string, customer_id bigint, revenue {AMOUNT_TYPE}, units {UNITS_TYPE}, month date"
_CUSTOMER_MONTHS_SCHEMA = "customer_id bigint, order_month date"
_COHORT_KEY = ["cohort_month", "order_month"]


class MonthlyRefresh(IncrementalRefresh):
    """Refreshes ``monthly_performance``, recomputing only the months with sales in each load.

    Distinct counts are not additive, so affected months must be reaggregated. Each load stores
    order totals clustered by month alongside its lines, and only those totals are reread.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        name = "monthly_performance"
        table = KeyedTable(spark, f"{root}/{name}", MART_SCHEMAS[name], ["month"])
        super().__init__(spark, root, table, rules)
        self.lines = AppendTable(
            spark, f"{root}/lines", STAR_SCHEMAS["raw_transactions"]
        )
        self._orders = ClusteredTable(
            spark, f"{root}/orders", _ORDERS_SCHEMA, "unix_date(month)"
        )

    def result(self) -> DataFrame:
        """Return the mart with ``previous_revenue`` from the initial load (null for new months)."""
        baseline = self.table.read(INITIAL_LOAD).selectExpr(
            "month", "revenue AS previous_revenue"
        )
        return self.table.read().join(baseline, "month", "left")

    def _absorb(self, raw_df: DataFrame, load_id: int) -> None:
        new_orders = stage(
            aggregate_orders(sales(self.lines.append(raw_df, load_id)), ["month"])
        )
        self._orders.add(new_orders, load_id)
        self.table.merge(
            months_from_orders(self._orders.near(new_orders, load_id)), load_id
        )


class CohortRefresh(IncrementalRefresh):
    """Refreshes ``cohort_retention``, where a late sale can move a customer to an earlier cohort.

    For each customer in a load, the previous contribution to the mart is subtracted and the updated
    contribution is added. Other customers' history is not reaggregated.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        name = "cohort_retention"
        table = KeyedTable(spark, f"{root}/{name}", MART_SCHEMAS[name], _COHORT_KEY)
        super().__init__(spark, root, table, rules)
        self._months = ClusteredTable(
            spark,
            f"{root}/months",
            _CUSTOMER_MONTHS_SCHEMA,
            "xxhash64(customer_id)",
            lambda df: df.distinct(),
        )

    def result(self) -> DataFrame:
        """Return the mart with initial-load ``previous_active_customers`` (null for new rows)."""
        previous_columns = named(previous_active_customers="active_customers")
        baseline = self.table.read(INITIAL_LOAD).select(*_COHORT_KEY, *previous_columns)
        return self.table.read().join(baseline, _COHORT_KEY, "left")

    def _absorb(self, raw_df: DataFrame, load_id: int) -> None:
        new_months = stage(active_months(customer_sales(raw_df)))
        self._months.add(new_months, load_id)
        known_months = self._months.near(new_months, load_id - 1).join(
            new_months, "customer_id", "left_semi"
        )
        customer_months = with_columns(
            union_all(
                [new_months, with_columns(known_months, known_month="order_month")]
            )
            .groupBy("customer_id", "order_month")
            .agg(*named(known_month="min(known_month)")),
            old_cohort="min(known_month) OVER (PARTITION BY customer_id)",
            new_cohort="min(order_month) OVER (PARTITION BY customer_id)",
        )
        deltas = customer_months.selectExpr(
            "stack(2, old_cohort, known_month, -1L, new_cohort, order_month, 1L)"
            " AS (cohort_month, order_month, active_customers)"
        ).filter("order_month IS NOT NULL")
        cohort_counts = stage(
            union_all([self.table.read(load_id - 1), deltas])
            .groupBy(_COHORT_KEY)
            .agg(*named(active_customers="sum(active_customers)"))
        )
        upserts = retention_rates(cohort_counts.filter("active_customers > 0"))
        self.table.merge(
            upserts, load_id, delete=cohort_counts.filter("active_customers = 0")
        )
