"""Detect returns made within a week of purchasing the same product."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses.returns import HAS_PURCHASE_KEY, PURCHASE_KEY
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.model.lines import sales_and_returns
from tillbook.operators.joins import join_lookup
from tillbook.operators.timeline import totals_as_of
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import stage
from tillbook.storage.tables import ClusteredTable, KeyedTable
from tillbook.streaming.base import StreamJob

_EVENTS_SCHEMA = (
    "message_id bigint, customer_id bigint, product_id string, moment timestamp_ntz, "
    "is_sale boolean, week bigint"
)
_QUICK_RETURNS_SCHEMA = (
    "message_id bigint, customer_id bigint, product_id string, returned_at timestamp_ntz, "
    "candidate_sales bigint, sold_at timestamp_ntz"
)


class QuickReturns(StreamJob):
    """Counts, for each return, the customer's purchases of that product in the prior 168 hours.

    A stream-stream join would keep both sides in state indefinitely and emit every pair for a hot
    key. Events are stored in a table clustered by week instead. An event can only affect returns
    in its own week and the next, so each batch rereads only those weeks and the preceding one,
    filtered to its own keys.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        super().__init__(spark, root, rules)
        self._events = ClusteredTable(spark, f"{root}/events", _EVENTS_SCHEMA, "week")
        self.table = KeyedTable(
            spark, f"{root}/returns", _QUICK_RETURNS_SCHEMA, ["message_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = with_columns(
            sales_and_returns(self._new_lines(batch_df, batch_id)).filter(
                HAS_PURCHASE_KEY
            ),
            moment="invoice_date",
            week="floor(unix_date(day) / 7)",
        )
        self._events.add(new_events_df, batch_id)
        events_df = stage(self._events_near(new_events_df, batch_id))
        matched_df = quick_returns(
            events_df.filter("is_sale"), events_df.filter("affected AND NOT is_sale")
        )
        self.table.merge(matched_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per matched return; ``sold_at`` is the latest matching purchase time."""
        return self.table.read()

    def _events_near(self, new_events_df: DataFrame, batch_id: int) -> DataFrame:
        """Read events with matching keys in the same or adjacent weeks, flagging ``affected`` weeks."""
        weeks_df = (
            with_columns(new_events_df, shift="explode(array(-1, 0, 1))")
            .groupBy(*PURCHASE_KEY, *named(week="week + shift"))
            .agg(*named(affected="max(shift) >= 0"))
        )
        return join_lookup(
            self._events.near(weeks_df, batch_id), weeks_df, [*PURCHASE_KEY, "week"]
        )


def quick_returns(sales_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Count matching purchases per return as the difference of two running counts a week apart."""
    join_keys = [*PURCHASE_KEY, "moment"]
    returns_df = returns_df.select(
        "message_id", *join_keys, *named(returned_at="moment")
    )
    lower_bound = "moment - INTERVAL 168 HOURS - INTERVAL 1 MICROSECOND"
    bounds_df = union_all(
        [
            with_columns(returns_df, sign="1"),
            with_columns(returns_df, sign="-1", moment=lower_bound),
        ]
    )
    purchases_df = with_columns(sales_df, sales="1L", sold_at="moment")
    running_totals_df = totals_as_of(
        purchases_df, bounds_df, PURCHASE_KEY, {"sales": "sum", "sold_at": "max"}
    )
    return (
        join_lookup(bounds_df, running_totals_df, join_keys)
        .groupBy("message_id", *PURCHASE_KEY, "returned_at")
        .agg(*named(candidate_sales="sum(sign * sales)", sold_at="max(sold_at)"))
        .filter("candidate_sales > 0")
    )
