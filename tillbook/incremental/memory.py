"""Deduplication state for the messages, orders and customers processed by earlier loads."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import to_day
from tillbook.functions.expressions import with_columns
from tillbook.schemas import column_names
from tillbook.storage.scratch import stage
from tillbook.storage.tables import ClusteredTable, filter_by_keys


class SeenKeys(ClusteredTable):
    """A persistent key set. Keys never expire, so arbitrarily late redeliveries are detected."""

    def first_sightings(self, df: DataFrame, load_id: int) -> DataFrame:
        """Return one row per key not seen in an earlier load, and record those keys.

        Rows are deduplicated within each task before the shuffle, so hot keys cannot cause skew.
        """
        keys = column_names(self.schema)
        df = stage(df.dropDuplicates(keys), self.spark)
        if self.versions.published(load_id - 1):
            df = stage(
                filter_by_keys(df, self.near(df, load_id - 1), keys, "left_anti")
            )
        self.add(df, load_id)
        return df


class SeenMessages(SeenKeys):
    """Processed message IDs. Redeliveries keep their ``sent_at``, so only that day is searched."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "message_id bigint, sent_date date", "unix_date(sent_date)"
        )

    def first_deliveries(self, messages: DataFrame, load_id: int) -> DataFrame:
        """Return previously unseen messages, deduplicated and with ``sent_date`` added."""
        return self.first_sightings(
            with_columns(messages, sent_date=to_day("sent_at")), load_id
        )
