"""Data quality monitoring for the feed: completeness, late arrivals and unknown keys."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import to_day
from tillbook.functions.expressions import named, union_all
from tillbook.marts.quality import CHECKS, check_counts
from tillbook.model.lines import IS_FACT
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.tables import KeyedTable
from tillbook.streaming.base import StreamJob

LATE_AFTER_HOURS = 24

_COUNT_COLUMNS = [*CHECKS, "late_rows", "redelivered_rows"]
_DAILY_CHECKS_SCHEMA = ", ".join(
    ["sent_date date", *(f"{column} bigint" for column in _COUNT_COLUMNS)]
)


class QualityChecks(StreamJob):
    """Runs the ``data_quality`` checks and counts late and redelivered rows per ``sent_date``.

    Keys are validated against snapshots of the given dimensions, which are never refreshed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        products: DataFrame,
        rules: TradingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        self._customers = self._pinned("dim_customer", customers.select("customer_id"))
        self._products = self._pinned("dim_product", products.select("product_id"))
        self.table = KeyedTable(
            spark, f"{root}/days", _DAILY_CHECKS_SCHEMA, ["sent_date"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = self._new_lines(batch_df, batch_id)
        checks_df = check_counts(
            messages_df,
            messages_df.filter(IS_FACT),
            self._customers,
            self._products,
            ["sent_date"],
        )
        is_late = f"sent_at > invoice_date + INTERVAL {LATE_AFTER_HOURS} HOURS"
        new_counts_df = messages_df.groupBy("sent_date").agg(
            *named(late_rows=f"count_if({is_late})", redelivered_rows="-count(*)")
        )
        total_counts_df = batch_df.groupBy(*named(sent_date=to_day("sent_at"))).agg(
            *named(
                **dict.fromkeys(_COUNT_COLUMNS, "0L") | {"redelivered_rows": "count(*)"}
            )
        )
        self.table.accumulate(
            union_all([checks_df, new_counts_df, total_counts_df]), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row for each day on which messages were sent."""
        return self.table.read()
