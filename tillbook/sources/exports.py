"""CSV exports of the marts, for the dashboard, the report and spreadsheets."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import MissingOutputError
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.money import MONEY_PLACES, RATE_PLACES, total
from tillbook.marts.quality import CHECK_ORDER
from tillbook.schemas import MART_SCHEMAS, column_types
from tillbook.session import run_concurrently
from tillbook.storage.files import StoragePath
from tillbook.storage.versions import VersionStore

# Sort keys for each export. The order holds across part files when read in filename order.
ROW_ORDER = {
    "kpi_summary": ["revenue"],
    "monthly_performance": ["month"],
    "country_performance": ["-revenue", "country"],
    "product_performance": ["-revenue", "product_id"],
    "rfm_segments": ["-monetary_value", "customer_id"],
    "cohort_retention": ["cohort_month", "order_month"],
    "data_quality": [CHECK_ORDER],
}
_RATE_COLUMNS = {"return_value_rate", "revenue_share", "retention_rate"}

# RFC 4180 quoting. By default Spark treats backslashes and NUL characters near a quote as escapes,
# and ends a record at any line break.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 2_000_000,
}
# With the default nullValue (the empty string), Spark also reads quoted empty strings as null. This
# sentinel cannot occur in a mart, because free-text values never start with whitespace.
_READ_OPTIONS = {**_DIALECT, "lineSep": "\n", "nullValue": " null ", "mode": "FAILFAST"}


def export_marts(marts: Mapping[str, DataFrame], path: str) -> None:
    """Publish marts as UTF-8 CSV with a header, in one version that replaces all earlier exports.

    Nulls are written as empty fields and empty strings are quoted. Numbers never use scientific
    notation.
    """
    spark = next(iter(marts.values())).sparkSession
    with VersionStore(spark, path).publish() as version_dir:
        run_concurrently(
            spark, lambda name: write_mart(name, marts[name], version_dir), marts
        )


def read_marts(
    spark: SparkSession, path: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read marts from one export version with their declared schemas; raise if any is missing."""
    version_dir = VersionStore(spark, path).current(f"export of {', '.join(names)}")
    if missing := set(names) - (
        MART_SCHEMAS.keys() & StoragePath(spark, version_dir).children()
    ):
        missing_names = ", ".join(sorted(missing))
        raise MissingOutputError(
            f"No export of {missing_names} has been published at {path}."
        )
    return {
        name: spark.read.schema(MART_SCHEMAS[name])
        .options(**_READ_OPTIONS)
        .csv(f"{version_dir}/{name}")
        for name in names
    }


def read_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a single exported mart. See ``read_marts``."""
    return read_marts(spark, path, [name])[name]


def describe_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each mart with metrics that would reveal a lossy CSV round trip."""
    return union_all(_describe(name, mart) for name, mart in marts.items())


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV in the export dialect, preserving row order across part files sorted by name."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def write_mart(name: str, mart: DataFrame, version_dir: str) -> None:
    """Write one mart to the directory of an unpublished export version."""
    dtypes = column_types(MART_SCHEMAS[name])
    decimal_casts = {
        column: f"CAST({column} AS DECIMAL(38,{RATE_PLACES if column in _RATE_COLUMNS else MONEY_PLACES}))"
        for column, dtype in dtypes.items()
        if dtype == "double"
    }
    sorted_mart = mart.select(*dtypes).orderBy(*map(F.expr, ROW_ORDER[name]))
    write_csv(with_columns(sorted_mart, **decimal_casts), f"{version_dir}/{name}")


def _describe(name: str, mart: DataFrame) -> DataFrame:
    string_columns = [column for column, dtype in mart.dtypes if dtype == "string"]

    def sum_across_columns(expr_template: str, columns: list[str]) -> str:
        return " + ".join(
            [total(expr_template.format(column)) for column in columns] or ["0L"]
        )

    return mart.agg(
        *named(
            mart=f"'{name}'",
            header=f"'{','.join(mart.columns)}'",
            row_count="count(*)",
            null_cells=sum_across_columns("int({} IS NULL)", mart.columns),
            empty_text_cells=sum_across_columns("int({} = '')", string_columns),
            text_length=sum_across_columns("length({})", string_columns),
        )
    )
