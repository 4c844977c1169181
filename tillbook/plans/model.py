"""Definitions and dependency graph of the thirteen warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillbook.marts import cohorts, quality, rfm, sales
from tillbook.model import star
from tillbook.model.cleaning import clean_lines
from tillbook.model.lines import HAS_CUSTOMER, IS_FACT, fact_lines, order_summary
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import STAR_SCHEMAS, column_names
from tillbook.session import run_concurrently

RAW = "raw_transactions"
# Intermediate table that saves each of the eight dependents below a full scan of the lines.
ORDER_SUMMARY = "order_summary"
ORDER_SUMMARY_DEPENDENTS = (
    "rfm_segments",
    "country_performance",
    "kpi_summary",
    "monthly_performance",
    "cohort_retention",
    "dim_customer",
    "dim_country",
    "dim_date",
)
# Line counts computed in one scan and shared by the fact table, dim_country and quality checks.
LINE_COUNTS = "line_census"

# Upstream tables that each table reads when they are materialized, in topological order.
TABLE_DEPENDENCIES = {
    RAW: [],
    ORDER_SUMMARY: [RAW],
    LINE_COUNTS: [RAW],
    "fact_transactions": [RAW, LINE_COUNTS],
    "dim_product": [RAW],
    "product_performance": [RAW, "dim_product"],
    **dict.fromkeys(ORDER_SUMMARY_DEPENDENTS, [RAW, ORDER_SUMMARY]),
    "dim_country": [RAW, ORDER_SUMMARY, LINE_COUNTS],
    "data_quality": [
        RAW,
        LINE_COUNTS,
        "fact_transactions",
        "dim_customer",
        "dim_product",
    ],
}


class Model:
    """Derives warehouse tables by name, reusing the materialized Parquet tables in ``stored``.

    Set ``is_clean`` if ``clean_lines`` has already been applied to the source with the same rules.
    """

    def __init__(
        self,
        source: DataFrame,
        rules: TradingRules = DEFAULT_RULES,
        is_clean: bool = False,
    ):
        self.rules = rules
        self.stored: dict[str, DataFrame] = {}
        self._census: tuple[DataFrame, int] | None = None
        self._cleaned = source if is_clean else clean_lines(source, rules)

    def take_census(self) -> None:
        """Compute line counts for downstream tables. The raw table must already be materialized."""
        lines = self.stored[RAW].select(column_names(STAR_SCHEMAS[RAW]))
        self._census = star.line_census(lines, **quality.SOURCE_COUNTS)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Derive the given tables concurrently and return them keyed by name."""
        names = list(names)
        tables = run_concurrently(self._cleaned.sparkSession, self.table, names)
        return dict(zip(names, tables, strict=True))

    def table(self, name: str) -> DataFrame:
        """Return the named table, deriving it if it has not been materialized."""
        if name in self.stored:
            return self.stored[name]
        raw = self.stored.get(RAW, self._cleaned)
        orders = self.stored.get(ORDER_SUMMARY)
        line_counts = self._census[0] if self._census else None
        facts = orders.filter(IS_FACT) if orders else fact_lines(raw)
        match name:
            case "raw_transactions":
                return raw
            case "order_summary":
                return order_summary(raw)
            case "dim_date":
                return star.dim_date(orders or raw)
            case "dim_customer":
                return (
                    star.dim_customer(orders, "lines")
                    if orders
                    else star.dim_customer(raw)
                )
            case "dim_product":
                return star.dim_product(raw, self.rules)
            case "dim_country":
                return star.dim_country(line_counts or orders or raw, self.rules)
            case "fact_transactions":
                return star.fact_transactions(raw, RAW in self.stored, self._census)
            case "kpi_summary":
                return sales.kpis_from_facts(
                    facts, is_summary=ORDER_SUMMARY in self.stored
                )
            case "monthly_performance" if orders:
                return sales.months_from_orders(facts.filter("is_sale"))
            case "monthly_performance":
                return sales.monthly_performance(raw)
            case "country_performance" if orders:
                return sales.countries_from_orders(facts.filter("is_sale"), self.rules)
            case "country_performance":
                return sales.country_performance(raw, self.rules)
            case "product_performance":
                return sales.product_performance(raw, self._products(raw), self.rules)
            case "rfm_segments":
                return rfm.rfm_segments(rfm.rfm_scores(rfm.metrics_from_facts(facts)))
            case "cohort_retention":
                months = cohorts.active_months(
                    facts.filter(f"is_sale AND {HAS_CUSTOMER}")
                )
                return cohorts.cohort_retention(cohorts.with_cohort(months))
            case "data_quality":
                fact = self.stored.get("fact_transactions")
                customers = self.table("dim_customer")
                return quality.data_quality(
                    raw,
                    fact or fact_lines(raw),
                    customers,
                    self._products(raw),
                    line_counts,
                )
        raise ValueError(f"The warehouse has no table named {name!r}.")

    def _products(self, raw: DataFrame) -> DataFrame:
        return self.stored.get("dim_product") or star.product_labels(raw, self.rules)
