"""Streaming sales metrics, updated as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analyses.trends import UNKNOWN
from tillbook.functions.dates import day_sequence
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import AMOUNT_TYPE, UNITS_TYPE, round_money, round_units
from tillbook.incremental.memory import SeenKeys
from tillbook.marts.measures import explode_members
from tillbook.model.lines import merchandise_sales, sales_and_returns
from tillbook.operators.ranking import top_per_group
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.tables import KeyedTable
from tillbook.streaming.base import StreamJob

_MARKET_DAY_KEYS = ["day", "country"]
_DISTINCT_KEYS_SCHEMA = (
    "day date, country string, invoice_id string, customer_id bigint"
)
_DAILY_SALES_SCHEMA = (
    f"day date, country string, revenue {AMOUNT_TYPE}, units {UNITS_TYPE}, orders bigint, customers bigint, "
    f"returned {AMOUNT_TYPE}"
)
_PRODUCT_WINDOW_KEYS = ["window_start", "product_id"]
_WINDOW_SALES_SCHEMA = (
    f"window_start date, product_id string, revenue {AMOUNT_TYPE}, units {UNITS_TYPE}"
)
_TOP_PRODUCTS_SCHEMA = "window_start date, position int, product_id string, revenue double, units_sold bigint"


class DailyMarketSales(StreamJob):
    """Aggregates sales and returns by invoice day and market, upserting only changed rows."""

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        super().__init__(spark, root, rules)
        self.table = KeyedTable(
            spark, f"{root}/days", _DAILY_SALES_SCHEMA, _MARKET_DAY_KEYS
        )
        self._members = SeenKeys(
            spark, f"{root}/members", _DISTINCT_KEYS_SCHEMA, "unix_date(day)"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = sales_and_returns(self._new_lines(batch_df, batch_id))
        lines_df = with_columns(lines_df, country=f"coalesce(country, '{UNKNOWN}')")
        keys_df = explode_members(
            lines_df.filter("is_sale"), _MARKET_DAY_KEYS, ["invoice_id", "customer_id"]
        )
        increments_df = with_columns(
            self._members.first_sightings(keys_df, batch_id),
            orders="bigint(invoice_id IS NOT NULL)",
            customers="bigint(customer_id IS NOT NULL)",
        )
        self.table.accumulate(union_all([lines_df, increments_df]), batch_id)

    def result(self) -> DataFrame:
        """Return one row per day and market with a sale or return."""
        return self.table.read().select(
            *named(
                calendar_date="day",
                country="country",
                revenue=round_money("coalesce(revenue, 0)"),
                units_sold=round_units("coalesce(units, 0)"),
                orders="coalesce(orders, 0)",
                customers="coalesce(customers, 0)",
                return_value=round_money("coalesce(returned, 0)"),
            )
        )


class TrendingProducts(StreamJob):
    """Tracks the top ``n`` merchandise products by revenue in ``days``-day windows that slide daily.

    Revenue never decreases, so only a window's previous top products and the products updated by
    the batch need to be reranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        n: int = 10,
        days: int = 7,
        rules: TradingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        self.n = n
        self.days = days
        self.table = KeyedTable(
            spark, f"{root}/leaders", _TOP_PRODUCTS_SCHEMA, ["window_start"]
        )
        self._totals = KeyedTable(
            spark, f"{root}/totals", _WINDOW_SALES_SCHEMA, _PRODUCT_WINDOW_KEYS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_sales_df = (
            merchandise_sales(self._new_lines(batch_df, batch_id), self.rules)
            .groupBy("product_id", "day")
            .agg(*named(revenue="sum(revenue)", units="sum(units)"))
        )
        window_starts = day_sequence(f"day - {self.days - 1}", "day")
        windowed_df = with_columns(
            daily_sales_df, window_start=f"explode({window_starts})"
        )
        updated_df = self._totals.accumulate(windowed_df, batch_id).select(
            *_PRODUCT_WINDOW_KEYS,
            *named(revenue=round_money("revenue"), units_sold=round_units("units")),
        )
        previous_top_df = (
            self.table.read(batch_id - 1)
            .join(
                updated_df.select("window_start").distinct(),
                "window_start",
                "left_semi",
            )
            .join(updated_df, ["window_start", "product_id"], "left_anti")
        )
        candidates_df = updated_df.unionByName(previous_top_df.drop("position"))
        order_by = [F.desc("revenue"), "product_id"]
        self.table.merge(
            top_per_group(candidates_df, ["window_start"], order_by, self.n), batch_id
        )

    def result(self) -> DataFrame:
        """Return the top products in each window, with their rank in ``position``."""
        return self.table.read()
