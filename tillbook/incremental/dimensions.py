"""Incremental upserts for the customer and product dimensions.

A mode or median cannot be updated from its previous value alone. Each load therefore appends its
counts per country or price to a state table, and the dimension rows for the affected keys are
recomputed from their accumulated counts. The source lines are never reread.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import named
from tillbook.functions.money import exact
from tillbook.incremental.base import INITIAL_LOAD, IncrementalRefresh
from tillbook.model.star import (
    aggregate_customer_activity,
    customers_from_activity,
    aggregate_product_activity,
    products_from_activity,
)
from tillbook.operators.joins import join_lookup
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import STAR_SCHEMAS
from tillbook.storage.scratch import stage
from tillbook.storage.tables import ClusteredTable, KeyedTable

_CUSTOMER_ACTIVITY_SCHEMA = "customer_id bigint, country string, lines bigint, first_seen_date date, last_seen_date date"
_OFFERS_SCHEMA = (
    "product_id string, description string, unit_price double, lines bigint, "
    "invoice_date timestamp_ntz"
)


class CustomerUpsert(IncrementalRefresh):
    """Upsert ``dim_customer``, using each customer's most frequent country over their full history."""

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        table = KeyedTable(
            spark, f"{root}/dim_customer", STAR_SCHEMAS["dim_customer"], ["customer_id"]
        )
        super().__init__(spark, root, table, rules)
        self._sightings = ClusteredTable(
            spark,
            f"{root}/sightings",
            _CUSTOMER_ACTIVITY_SCHEMA,
            "xxhash64(customer_id)",
            _merge_customer_activity,
        )

    def result(self) -> DataFrame:
        """Return the dimension with each row's ``change_kind``."""
        tracked_cols = ["first_seen_date", "last_seen_date", "primary_country"]
        return _with_change_kind(self.table, tracked_cols)

    def _absorb(self, raw: DataFrame, load_id: int) -> None:
        activity = _update_running_counts(
            self._sightings, aggregate_customer_activity(raw), load_id, "customer_id"
        )
        self.table.merge(
            customers_from_activity(_merge_customer_activity(activity)), load_id
        )


class ProductUpsert(IncrementalRefresh):
    """Upsert ``dim_product`` with exact medians and descriptions chosen by invoice date, not arrival."""

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        table = KeyedTable(
            spark, f"{root}/dim_product", STAR_SCHEMAS["dim_product"], ["product_id"]
        )
        super().__init__(spark, root, table, rules)
        self._offers = ClusteredTable(
            spark,
            f"{root}/offers",
            _OFFERS_SCHEMA,
            "xxhash64(product_id)",
            _merge_offers,
        )

    def result(self) -> DataFrame:
        """Return the dimension with each row's ``change_kind``."""
        return _with_change_kind(
            self.table, ["product_description", exact("median_unit_price")]
        )

    def _absorb(self, raw: DataFrame, load_id: int) -> None:
        activity = _update_running_counts(
            self._offers, aggregate_product_activity(raw), load_id, "product_id"
        )
        self.table.merge(products_from_activity(stage(activity), self.rules), load_id)


def _merge_customer_activity(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("customer_id", "country").agg(
        *named(
            lines="sum(lines)",
            first_seen_date="min(first_seen_date)",
            last_seen_date="max(last_seen_date)",
        )
    )


def _merge_offers(offers: DataFrame) -> DataFrame:
    return aggregate_product_activity(offers, weight="lines")


def _update_running_counts(
    state_table: ClusteredTable, counts: DataFrame, load_id: int, key: str
) -> DataFrame:
    """Append a load's counts and return the counts from all loads for the affected keys."""
    new_counts = stage(counts)
    state_table.add(new_counts, load_id)
    if load_id == INITIAL_LOAD:
        return new_counts
    return join_lookup(
        state_table.near(new_counts, load_id),
        new_counts.select(key).distinct(),
        [key],
        "left_semi",
    )


def _with_change_kind(table: KeyedTable, tracked_cols: Sequence[str]) -> DataFrame:
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    current = table.read()
    initial = table.read(INITIAL_LOAD).select(
        *table.keys, *named(before=tracked_struct)
    )
    change_kind = f"""CASE
        WHEN before IS NULL THEN 'inserted'
        WHEN before <=> {tracked_struct} THEN 'unchanged'
        ELSE 'updated'
    END"""
    joined = current.join(initial, table.keys, "left")
    return joined.select(*current.columns, *named(change_kind=change_kind))
