"""Parquet tables with idempotent writes, versioned by load ID."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.schemas import column_names, column_types
from tillbook.storage.scratch import stage
from tillbook.storage.versions import FULL, PART, VersionStore

NUM_CLUSTERS = 4096


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = {
        column: f"CAST(NULL AS {dtype})"
        for column, dtype in column_types(schema).items()
    }
    return spark.range(1).filter("false").select(*named(**null_exprs))


class AppendTable:
    """An append-only table with one directory per load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.versions = VersionStore(spark, path)

    def append(self, df: DataFrame, load_id: int) -> DataFrame:
        """Append one load and return its rows as read back from storage."""
        df = df.select(column_names(self.schema))
        with self.versions.publish(load_id, PART) as output_dir:
            df.write.parquet(output_dir, partitionBy=self.partition_by)
        return self._scan([output_dir])

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read all loads, or only those up to and including ``up_to``."""
        return self._scan(
            [version.folder for version in self.versions.published(up_to)]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)


class ClusteredTable:
    """An append-only table, clustered so that each load can look up its keys without a full scan.

    Rows are clustered by an integer expression, such as a day number or key hash, so lookups skip
    the files and row groups of other clusters. After ``max_parts`` loads the table is compacted
    into one directory, optionally using ``combine`` to merge rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        cluster: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_parts: int = 24,
    ):
        self.spark = spark
        self.schema = schema
        self.combine = combine
        self.max_parts = max_parts
        self.versions = VersionStore(spark, path)
        self._cluster = f"int(pmod(coalesce({cluster}, 0), {NUM_CLUSTERS}))"

    def add(self, df: DataFrame, load_id: int) -> None:
        """Append one load, compacting the table if needed."""
        df = df.select(column_names(self.schema))
        prior_versions = self.versions.live(load_id - 1)
        kind = PART if prior_versions else FULL
        if len(prior_versions) > self.max_parts:
            kind = FULL
            df = self.combine(df.unionByName(self._scan(load_id - 1).drop("_cluster")))
        clustered_df = with_columns(df, _cluster=self._cluster).hint(
            "rebalance", "_cluster"
        )
        with self.versions.publish(load_id, kind) as output_dir:
            clustered_df.sortWithinPartitions("_cluster").write.parquet(output_dir)

    def near(self, lookup_df: DataFrame, up_to: int) -> DataFrame:
        """Read the rows, as of load ``up_to``, that share a cluster with a row in ``lookup_df``."""
        cluster_ids = lookup_df.selectExpr(self._cluster).distinct().collect()
        in_list = ", ".join(str(cluster_id) for (cluster_id,) in cluster_ids) or "NULL"
        return self._scan(up_to).filter(f"_cluster IN ({in_list})").drop("_cluster")

    def _scan(self, up_to: int) -> DataFrame:
        schema = f"{self.schema}, _cluster int"
        paths = [version.folder for version in self.versions.live(up_to)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table in which each load replaces or deletes all rows for its keys.

    A load writes only a delta, which readers apply to the latest full snapshot. The table is
    compacted into a new snapshot after ``max_parts`` loads to keep reads from slowing down.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 24,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.max_parts = max_parts
        self.versions = VersionStore(spark, path)

    def merge(
        self, df: DataFrame, load_id: int, delete: DataFrame | None = None
    ) -> None:
        """Upsert by key: remove existing rows matching ``df`` or ``delete``, then insert ``df``."""
        changes_df = with_columns(
            df.select(column_names(self.schema)), _deleted="false"
        )
        if delete is not None:
            changes_df = union_all(
                [changes_df, with_columns(delete.select(self.keys), _deleted="true")]
            )
        prior_versions = self.versions.live(load_id - 1)
        if not prior_versions:
            kind, output_df = FULL, _get_upserts(changes_df)
        elif len(prior_versions) <= self.max_parts:
            kind = PART
            output_df = with_columns(changes_df, _load=f"{load_id}L")
        else:
            kind = FULL
            output_df = self._overlay(
                self.read(load_id - 1), stage(changes_df, self.spark)
            )
        with self.versions.publish(load_id, kind) as output_dir:
            output_df.write.parquet(output_dir)

    def accumulate(self, df: DataFrame, load_id: int, **agg_funcs: str) -> DataFrame:
        """Aggregate ``df`` into the stored totals by key and return the updated rows.

        Columns are summed unless ``agg_funcs`` specifies another aggregate, such as ``max``.
        """
        value_cols = [
            column for column in column_names(self.schema) if column not in self.keys
        ]
        agg_exprs = named(
            **{
                column: f"{agg_funcs.get(column, 'sum')}({column})"
                for column in value_cols
            }
        )
        totals_df = stage(df.groupBy(self.keys).agg(*agg_exprs), self.spark)
        if self.versions.published(load_id - 1):
            existing_df = filter_by_keys(
                self.read(load_id - 1), totals_df, self.keys, "left_semi"
            )
            totals_df = stage(
                union_all([existing_df, totals_df]).groupBy(self.keys).agg(*agg_exprs)
            )
        self.merge(totals_df, load_id)
        return totals_df

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the table's current state, or its state as of load ``up_to``."""
        paths = [version.folder for version in self.versions.live(up_to)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        snapshot_path, *delta_paths = paths
        base_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not delta_paths:
            return base_df
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _load bigint"
        )
        changes_df = reader.parquet(*delta_paths)
        if len(delta_paths) > 1:
            latest_loads_df = changes_df.groupBy(self.keys).agg(
                *named(_load="max(_load)")
            )
            changes_df = filter_by_keys(
                changes_df, latest_loads_df, [*self.keys, "_load"], "left_semi"
            )
        return self._overlay(base_df, changes_df.drop("_load"))

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = filter_by_keys(
            base_df, changes_df.select(self.keys).distinct(), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(_get_upserts(changes_df))


def _get_upserts(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("NOT _deleted").drop("_deleted")


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on ``keys``."""
    join_condition = " AND ".join(f"this.{key} <=> other.{key}" for key in keys)
    return df.alias("this").join(other_df.alias("other"), F.expr(join_condition), how)
