"""Streaming metrics per buyer."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses.segments import filter_at_risk
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import AMOUNT_TYPE, round_money
from tillbook.incremental.base import INITIAL_LOAD
from tillbook.incremental.memory import SeenKeys
from tillbook.marts.rfm import MEASURES, prepare_rfm_lines, with_recency
from tillbook.model.lines import HAS_CUSTOMER, customer_sales, fact_lines
from tillbook.operators.joins import join_lookup
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import scratch_scope
from tillbook.storage.tables import KeyedTable
from tillbook.streaming.base import StreamJob

_ORDER_KEYS_SCHEMA = "customer_id bigint, invoice_id string"
_BUYER_METRICS_SCHEMA = (
    f"customer_id bigint, day date, orders bigint, revenue {AMOUNT_TYPE}"
)
_CONVERSIONS_SCHEMA = (
    "customer_id bigint, prior_value double, first_sale_at timestamp_ntz, orders bigint, "
    f"revenue {AMOUNT_TYPE}"
)


class LiveRfmMetrics(StreamJob):
    """Tracks each buyer's last sale date, order count and spend.

    State is bootstrapped from the ledger's cleaned lines before the first batch, so an invoice
    split across loads still counts once. Recency changes for every buyer whenever the latest date
    in the data advances, so it is computed on read rather than stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ledger_df: DataFrame,
        rules: TradingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        self.table = KeyedTable(
            spark, f"{root}/buyers", _BUYER_METRICS_SCHEMA, ["customer_id"]
        )
        self.orders = _create_seen_orders_store(spark, root)
        if not self.table.versions.published():
            with scratch_scope():
                self._absorb(ledger_df, INITIAL_LOAD)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._absorb(self._new_lines(batch_df, batch_id), batch_id + 1)

    def result(self) -> DataFrame:
        """Return one row of RFM metrics per buyer."""
        metric_cols = named(
            last_sale_date="day",
            frequency="orders",
            monetary_value=round_money("revenue"),
        )
        buyers_df = with_recency(self.table.read().select("customer_id", *metric_cols))
        return buyers_df.select("customer_id", "last_sale_date", *MEASURES.values())

    def _absorb(self, lines_df: DataFrame, load_id: int) -> None:
        increments_df = _with_new_orders(
            prepare_rfm_lines(lines_df), self.orders, load_id
        )
        self.table.accumulate(increments_df, load_id, day="max")


class WinbackConversions(StreamJob):
    """Tracks which at-risk buyers in a stored ``rfm_segments`` mart buy again, and their spend.

    Only sales after the last day in ``ledger_df``, the mart's source lines, are counted, so a
    backdated line is not a conversion. No data is stored for customers outside the audience.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rfm_df: DataFrame,
        ledger_df: DataFrame,
        rules: TradingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        audience_df = filter_at_risk(rfm_df).selectExpr(
            "customer_id", "monetary_value AS prior_value"
        )
        self._audience = self._pinned("audience", audience_df)
        last_day_df = fact_lines(ledger_df).selectExpr(
            "coalesce(unix_date(max(day)), 0) AS last_day"
        )
        (self._last_ledger_day,) = self._pinned("ledger_end", last_day_df).first()
        self.table = KeyedTable(
            spark, f"{root}/comebacks", _CONVERSIONS_SCHEMA, ["customer_id"]
        )
        self.orders = _create_seen_orders_store(spark, root)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = join_lookup(batch_df, self._audience, ["customer_id"])
        sales_df = customer_sales(self._new_lines(messages_df, batch_id))
        sales_df = sales_df.filter(f"unix_date(day) > {self._last_ledger_day}")
        increments_df = _with_new_orders(
            with_columns(sales_df, first_sale_at="invoice_date"), self.orders, batch_id
        )
        self.table.accumulate(
            increments_df, batch_id, prior_value="max", first_sale_at="min"
        )

    def result(self) -> DataFrame:
        """Return one row per audience member who converted."""
        return with_columns(self.table.read(), revenue=round_money("revenue"))


def _create_seen_orders_store(spark: SparkSession, root: str) -> SeenKeys:
    return SeenKeys(spark, f"{root}/orders", _ORDER_KEYS_SCHEMA, "xxhash64(invoice_id)")


def _with_new_orders(
    lines_df: DataFrame, seen_orders: SeenKeys, load_id: int
) -> DataFrame:
    """Append a row with ``orders = 1`` for each buyer order not counted in an earlier load."""
    orders_df = lines_df.filter(HAS_CUSTOMER).select("customer_id", "invoice_id")
    new_orders_df = with_columns(
        seen_orders.first_sightings(orders_df, load_id), orders="1L"
    )
    return union_all([lines_df.drop("orders"), new_orders_df])
