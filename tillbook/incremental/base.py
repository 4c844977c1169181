"""Shared logic for incremental refreshes from the feed: load IDs and message deduplication."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import MissingOutputError
from tillbook.functions.dates import month_start
from tillbook.incremental.memory import SeenMessages
from tillbook.model.cleaning import clean_lines
from tillbook.rules import TradingRules
from tillbook.storage.scratch import scratch_scope
from tillbook.storage.tables import KeyedTable

INITIAL_LOAD = 0


class IncrementalRefresh(ABC):
    """Base class for tables initialized from the ledger and updated from batches of feed messages.

    ``table`` is written last, so a load is committed exactly when the table has a version with its
    ID. After an interruption, the next load reuses the uncommitted ID and overwrites any partial
    output. Replaying a committed load is idempotent because it contains no new messages.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: KeyedTable, rules: TradingRules
    ):
        self.table = table
        self.rules = rules
        self._messages = SeenMessages(spark, f"{root}/messages")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current table compared with its initial snapshot."""

    @abstractmethod
    def _absorb(self, raw: DataFrame, load_id: int) -> None:
        """Update the stored tables with cleaned lines that have not been processed yet."""

    def open(self, ledger: DataFrame) -> None:
        """Initialize the table from the ledger, unless it is already initialized."""
        if self.table.versions.next_number() == INITIAL_LOAD:
            with scratch_scope():
                self._absorb(clean_lines(ledger, self.rules), INITIAL_LOAD)

    def apply(self, messages: DataFrame) -> None:
        """Apply one batch of messages. Batch boundaries and order do not affect the final result."""
        load_id = self.table.versions.next_number()
        if load_id == INITIAL_LOAD:
            raise MissingOutputError(
                f"Open {self.table.versions.path} with a ledger first."
            )
        with scratch_scope():
            new_messages = self._messages.first_deliveries(messages, load_id)
            self._absorb(clean_lines(new_messages, self.rules), load_id)

    def apply_by_month(self, feed: DataFrame) -> None:
        """Apply a feed as one load per calendar month of ``sent_at``, oldest first."""
        sent_month = month_start("sent_at")
        for (month,) in sorted(feed.selectExpr(sent_month).distinct().collect()):
            self.apply(feed.filter(f"{sent_month} = DATE '{month}'"))
