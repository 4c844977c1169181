"""Exactly-once ingestion of incoming lines and files."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import total
from tillbook.model.lines import IS_FACT
from tillbook.model.star import with_dimension_keys
from tillbook.operators.joins import join_lookup
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.sources import landed
from tillbook.storage.scratch import stage
from tillbook.storage.tables import AppendTable, KeyedTable
from tillbook.streaming.base import StreamJob

_LOADED_LINES_SCHEMA = (
    "message_id bigint, invoice_id string, date_key int, invoice_date timestamp_ntz, "
    "customer_id bigint, product_id string, country string, country_key bigint, quantity double, "
    "unit_price double, line_value double, sales_revenue double, return_value double, "
    "is_sale boolean, is_return boolean, is_cancelled boolean, description string, outcome string"
)
_RECORD_COUNTS = {
    "accepted_records": f"count_if(outcome = '{landed.ACCEPTED}')",
    "rejected_records": f"count_if(outcome = '{landed.REJECTED_RECORD}')",
    "fact_records": f"count_if({IS_FACT})",
}
_MANIFEST_SCHEMA = (
    "delivery string, loaded_file_id bigint, file_id bigint, file_name string, copies bigint, "
    "status string, accepted_records bigint, rejected_records bigint, fact_records bigint"
)


class FactLoad(StreamJob):
    """Cleans feed messages and appends them to the fact table.

    Country keys come from a ``dim_country`` snapshot. Unmatched countries get a null key, so
    existing keys never change. The table is partitioned by ``outcome`` to separate quarantined
    records from fact rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        countries: DataFrame,
        rules: TradingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root, rules)
        self._countries = self._pinned("dim_country", countries)
        self._lines = AppendTable(
            spark, f"{root}/lines", _LOADED_LINES_SCHEMA, partition_by="outcome"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = with_columns(
            self._new_lines(batch_df, batch_id),
            description=f"if({IS_FACT}, NULL, description)",
            outcome=f"""CASE
                WHEN invoice_id IS NULL THEN 'no_invoice'
                WHEN invoice_date IS NULL THEN 'no_date'
                ELSE '{landed.ACCEPTED}'
            END""",
        )
        self._lines.append(with_dimension_keys(lines_df, self._countries), batch_id)

    def result(self) -> DataFrame:
        """Return the accepted fact rows."""
        accepted_df = self._lines.read().filter(f"outcome = '{landed.ACCEPTED}'")
        return accepted_df.drop("description", "outcome")

    def quarantine(self) -> DataFrame:
        """Return messages missing an invoice ID or date, with the reason in ``outcome``."""
        return self._lines.read().filter(f"outcome != '{landed.ACCEPTED}'")


class LandedFilesLoad(StreamJob):
    """Ingests export files as they land, deduplicating deliveries by name, format and content.

    The manifest also serves as the deduplication state. It is keyed by a SHA-256 digest, so file
    content is never stored twice. Stored lines reference the manifest's ``loaded_file_id``.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: TradingRules = DEFAULT_RULES
    ):
        super().__init__(spark, root, rules)
        self.parsed = AppendTable(
            spark, f"{root}/parsed", landed.PARSED_SCHEMA, partition_by="outcome"
        )
        self.manifest = KeyedTable(
            spark, f"{root}/manifest", _MANIFEST_SCHEMA, ["delivery"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = named(file_id="min(file_id)", copies="count(*)")
        by_delivery = batch_df.groupBy(
            *named(delivery=landed.DELIVERY_HASH_EXPR), "file_name"
        )
        incoming_df = stage(by_delivery.agg(*agg_exprs), self.spark)
        existing_df = stage(
            self.manifest.read(batch_id - 1).join(incoming_df, "delivery", "left_semi")
        )
        new_ids_df = incoming_df.join(existing_df, "delivery", "left_anti").select(
            "file_id"
        )

        files_df = join_lookup(batch_df, new_ids_df, ["file_id"], "left_semi")
        parsed_df = union_all(
            [
                landed.parse_files(files_df, self.rules),
                landed.reject_unsupported_files(files_df),
            ]
        )
        status_expr = f"max(if(outcome = '{landed.REJECTED_FILE}', 'rejected', NULL))"
        file_stats = self.parsed.append(parsed_df, batch_id).groupBy("file_id")
        file_stats = file_stats.agg(*named(status=status_expr, **_RECORD_COUNTS))

        entries_df = union_all(
            [existing_df, incoming_df.join(file_stats, "file_id", "left")]
        )
        merged_df = entries_df.groupBy("delivery", "file_name").agg(
            *named(
                loaded_file_id="coalesce(min(loaded_file_id), min(file_id))",
                file_id="min(file_id)",
                copies="sum(copies)",
                status="coalesce(max(status), 'loaded')",
                **{column: total(column) for column in _RECORD_COUNTS},
            )
        )
        self.manifest.merge(merged_df, batch_id)

    def result(self) -> DataFrame:
        """Return the manifest: one row per delivery, identified by its lowest ``file_id``."""
        return self.manifest.read().drop("delivery", "loaded_file_id")
