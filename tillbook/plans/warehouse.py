"""Full refresh of the warehouse and read access to its published tables.

Each build writes its tables, exports and metrics to a new directory under ``ROOT/builds``, then
publishes them atomically with a single commit marker. Derived outputs, such as the report, are
stored in the same directory. Readers never see a mix of builds, and an aborted build has no effect.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import MissingOutputError
from tillbook.functions.expressions import literal, named, union_all
from tillbook.functions.money import AMOUNT_TYPE, line_value_parts, round_money
from tillbook.plans.model import (
    TABLE_DEPENDENCIES,
    LINE_COUNTS,
    ORDER_SUMMARY_DEPENDENTS,
    ORDER_SUMMARY,
    RAW,
    Model,
)
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import MART_SCHEMAS, TABLE_SCHEMAS
from tillbook.session import Job, run_with_dependencies, run_concurrently
from tillbook.sources import landed
from tillbook.sources.exports import write_mart
from tillbook.sources.metrics import read_metrics, write_metrics
from tillbook.storage.files import StoragePath
from tillbook.storage.scratch import scratch_folder, scratch_scope
from tillbook.storage.versions import VersionStore

# Column summed into each table's control total, for quick comparison between builds.
CONTROL_COLUMNS = {
    RAW: "sales_revenue",
    "fact_transactions": "sales_revenue",
    "kpi_summary": "revenue",
    "monthly_performance": "revenue",
    "country_performance": "revenue",
    "product_performance": "revenue",
    "rfm_segments": "monetary_value",
    "cohort_retention": "active_customers",
    "data_quality": "check_value",
}

_RULES_FILE = "_rules.json"


class Warehouse:
    """Snapshot of the latest build under an output root, resolved when the instance is created.

    ``exports``, ``metrics`` and ``report`` are the paths of that build's other outputs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.folder = builds(spark, root).current("warehouse")
        self.exports, self.metrics = f"{self.folder}/exports", f"{self.folder}/metrics"
        self.report = f"{self.folder}/report"
        self._tables = f"{self.folder}/tables"
        self.table_names = sorted(
            TABLE_SCHEMAS.keys() & StoragePath(spark, self._tables).children()
        )

    def rules(self) -> TradingRules:
        """Load the rules used for this build. Downstream jobs must use the same rules."""
        rules_json = StoragePath(
            self.spark, f"{self._tables}/{_RULES_FILE}"
        ).read_text()
        return TradingRules(**json.loads(rules_json))

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        if name not in self.table_names:
            raise MissingOutputError(
                f"The warehouse at {self.root} has no table {name}."
            )
        # Infer the schema only for the raw table, which may carry undeclared source columns.
        reader = (
            self.spark.read
            if name == RAW
            else self.spark.read.schema(TABLE_SCHEMAS[name])
        )
        return reader.parquet(f"{self._tables}/{name}")

    def sql(self, query: str) -> DataFrame:
        """Run a read-only SQL query that references warehouse tables by name.

        The query is wrapped in a subquery, so write statements fail with a syntax error. Table
        names are bound as CTEs scoped to this query.
        """
        referenced_tables = {
            name: self.table(name)
            for name in TABLE_SCHEMAS
            if re.search(rf"(?i)\b{name}\b", query)
        }
        wrapped_query = f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)"
        if not referenced_tables:
            return self.spark.sql(wrapped_query)
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        escaped_query = wrapped_query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} {escaped_query}", **referenced_tables)

    def inventory(self) -> DataFrame:
        """Return one row per stored table, with its columns, row count and control total."""
        return union_all(run_concurrently(self.spark, self._describe, self.table_names))

    def point_fixed_paths(self) -> None:
        """Update the stable paths that let external tools find this build without commit markers.

        ``ROOT/exports/metrics.json`` is the metrics document. ``ROOT/exports/<mart>/manifest``
        lists the mart's CSV files in row order, one per line, as in Hive's symlink input format.
        """

        def list_part_files(directory: str) -> list[str]:
            names = StoragePath(self.spark, directory).children()
            return [f"{directory}/{name}" for name in names if name.startswith("part-")]

        exports_dir = VersionStore(self.spark, self.exports).current("export")
        for mart in MART_SCHEMAS:
            manifest = "".join(
                f"{file}\n" for file in list_part_files(f"{exports_dir}/{mart}")
            )
            StoragePath(self.spark, f"{self.root}/exports/{mart}/manifest").rewrite(
                manifest
            )
        part_files = list_part_files(
            VersionStore(self.spark, self.metrics).current("metrics document")
        )
        metrics_json = "".join(
            StoragePath(self.spark, file).read_text() for file in part_files
        )
        StoragePath(self.spark, f"{self.root}/exports/metrics.json").rewrite(
            metrics_json
        )

    def _describe(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self._tables}/{name}")
        control_parts = line_value_parts(f"double({CONTROL_COLUMNS.get(name, 'NULL')})")
        return df.agg(
            *named(
                table_name=f"'{name}'",
                column_names=literal(",".join(df.columns)),
                row_count="count(*)",
                control_total=round_money(control_parts.summed().joined(AMOUNT_TYPE)),
            )
        )


def builds(spark: SparkSession, root: str) -> VersionStore:
    """Return the version store for the builds under an output root."""
    return VersionStore(spark, f"{root}/builds")


def list_superseded_builds(spark: SparkSession, root: str) -> list[str]:
    """List superseded build directories, which can be expired once no query is reading them."""
    return [version.folder for version in builds(spark, root).replaced()]


def build_warehouse(
    source: DataFrame,
    root: str,
    rules: TradingRules = DEFAULT_RULES,
    rejected_df: DataFrame | None = None,
) -> Warehouse:
    """Rebuild the thirteen tables, the CSV exports and the metrics document from source lines.

    A missing source column fails the build before any write; data quality counts never fail it.
    Records in ``rejected_df`` are written to ``quarantine/records`` in the build directory.
    """
    model = Model(source, rules)
    with new_build(source.sparkSession, root) as build_dir:
        write_build(
            model, build_dir, {"quarantine/records": rejected_df} if rejected_df else {}
        )
    return Warehouse(source.sparkSession, root)


def build_from_landed_files(
    files: DataFrame, root: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Parse landed files into the build's ``landed`` directory and build from the accepted lines.

    Returns one row with the build metrics and the counts of rejected files and records.
    """
    with new_build(files.sparkSession, root) as build_dir:
        parsed_df = landed.store_parsed(
            landed.parse_files(files, rules), f"{build_dir}/landed"
        )
        write_build(
            Model(landed.get_accepted_lines(parsed_df).drop("file_id"), rules),
            build_dir,
            {},
        )
    rejection_counts = landed.quarantine(parsed_df).agg(
        *named(
            rejected_files=f"count_if(outcome = '{landed.REJECTED_FILE}')",
            rejected_records=f"count_if(outcome = '{landed.REJECTED_RECORD}')",
        )
    )
    return (
        read_metrics(files.sparkSession, f"{build_dir}/metrics")
        .withColumn("rejected", rejection_counts.selectExpr("struct(*)").scalar())
        .selectExpr("* EXCEPT (rejected)", "rejected.*")
    )


def publish_tables(
    source: DataFrame,
    root: str,
    names: Collection[str],
    rules: TradingRules = DEFAULT_RULES,
) -> Warehouse:
    """Publish a build with only the named tables and no exports, replacing the previous build."""
    spark = source.sparkSession
    model = Model(source, rules)
    with scratch_scope(), builds(spark, root).publish() as build_dir:
        run_with_dependencies(spark, _table_jobs(model, build_dir, names))
    return Warehouse(spark, root)


@contextmanager
def new_build(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a directory for ``write_build``, then publish it and update the stable paths."""
    with builds(spark, root).publish() as build_dir:
        yield build_dir
    Warehouse(spark, root).point_fixed_paths()


def write_build(
    model: Model, build_dir: str, extra_tables: Mapping[str, DataFrame]
) -> None:
    """Write all build outputs and ``extra_tables``, each as soon as its dependencies finish."""
    spark = model.table(RAW).sparkSession
    stored_tables = model.stored

    def export_mart(name: str) -> None:
        write_mart(name, stored_tables[name], exports_dir)

    def export_metrics() -> None:
        write_metrics(
            stored_tables["kpi_summary"],
            stored_tables["data_quality"],
            f"{build_dir}/metrics",
        )

    with scratch_scope(), VersionStore(
        spark, f"{build_dir}/exports"
    ).publish() as exports_dir:
        jobs = _table_jobs(model, build_dir, TABLE_SCHEMAS)
        jobs |= {
            f"{name}.csv": (partial(export_mart, name), [name]) for name in MART_SCHEMAS
        }
        jobs["metrics"] = (export_metrics, ["kpi_summary", "data_quality"])
        for path, df in extra_tables.items():
            jobs[path] = (partial(df.write.parquet, f"{build_dir}/{path}"), [])
        run_with_dependencies(spark, jobs)


def _table_jobs(model: Model, build_dir: str, names: Collection[str]) -> dict[str, Job]:
    spark = model.table(RAW).sparkSession
    StoragePath(spark, f"{build_dir}/tables/{_RULES_FILE}").create(
        json.dumps(asdict(model.rules))
    )
    paths = {name: f"{build_dir}/tables/{name}" for name in names}
    if len(paths.keys() & ORDER_SUMMARY_DEPENDENTS) > 1:
        paths[ORDER_SUMMARY] = f"{scratch_folder(spark)}/{ORDER_SUMMARY}"

    def materialize_table(name: str) -> None:
        with scratch_scope():
            df = model.table(name)
            df.write.parquet(paths[name])
        model.stored[name] = spark.read.schema(df.schema).parquet(paths[name])

    tasks = {name: partial(materialize_table, name) for name in paths}
    if paths.keys() >= {RAW, "fact_transactions", "data_quality"}:
        tasks[LINE_COUNTS] = model.take_census
    return {
        name: (tasks[name], deps)
        for name, deps in TABLE_DEPENDENCIES.items()
        if name in tasks
    }
