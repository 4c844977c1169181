"""Base class for streaming jobs that can be stopped and resumed at any point."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.incremental.memory import SeenMessages
from tillbook.model.cleaning import clean_lines
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.storage.scratch import scratch_scope
from tillbook.storage.versions import VersionStore


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables under ``root`` on shared storage.

    Table writes are versioned by batch ID, which makes them idempotent: a batch replayed after a
    restart replaces its own earlier output, so no lines are lost or duplicated.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.root = root
        self.rules = rules

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Safe to read while the job is running."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _new_lines(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate feed messages across batches and return the new ones as cleaned lines."""
        seen_messages = SeenMessages(self.spark, f"{self.root}/messages")
        return clean_lines(
            seen_messages.first_deliveries(batch_df, batch_id), self.rules
        )

    def _pinned(self, name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of ``df`` taken when the job first started.

        This isolates a resumed job from warehouse rebuilds, which may change keys or segments.
        """
        snapshots = VersionStore(self.spark, f"{self.root}/{name}")
        if not snapshots.published():
            with snapshots.publish() as output_dir:
                df.write.parquet(output_dir)
        return self.spark.read.schema(df.schema).parquet(snapshots.current(name))
