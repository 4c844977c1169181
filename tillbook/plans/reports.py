"""Datasets for the findings, the executive report and the dashboard.

Each dataset combines tables with different schemas, so it is returned in long format: one row per
cell, with strings and dates in ``text_value`` and numbers in ``number_value``. Numbered sections
are top-N lists or have one row per month, segment or check, so their unpartitioned windows are small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import markets, products, retention, segments, trends
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.marts.quality import CHECK_ORDER
from tillbook.operators.ranking import with_position
from tillbook.plans.analyses import ANALYSES
from tillbook.plans.warehouse import Warehouse
from tillbook.schemas import MART_SCHEMAS
from tillbook.session import run_concurrently
from tillbook.sources.exports import read_marts, write_csv
from tillbook.storage.versions import VersionStore

REPORT_SECTIONS = (
    "kpis",
    "monthly",
    "markets",
    "products",
    "segments",
    "cohorts",
    "quality",
)
QUESTIONS = (
    "revenue_growth",
    "top_international_markets",
    "product_pareto",
    "at_risk_customers",
    "early_retention",
)


def business_questions(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Run the five standard analyses on one build, returning cells by ``question`` and ``row_no``.

    The full results are also published to ``path`` as sorted CSV.
    """
    warehouse = Warehouse(spark, root)

    def run_analysis(name: str) -> DataFrame:
        df = ANALYSES[name].unordered(warehouse)
        ranked_df = with_position(df, ANALYSES[name].order(df))
        write_csv(
            ranked_df.orderBy("position").select(df.columns), f"{output_dir}/{name}"
        )
        select_exprs = (
            f"string({c}) AS {c}" if c == "customer_id" else c for c in df.columns
        )
        return _unpivot_cells(
            ranked_df.selectExpr("position AS row_no", *select_exprs),
            "question",
            name,
            "row_no",
        )

    with VersionStore(spark, path).publish() as output_dir:
        return union_all(run_concurrently(spark, run_analysis, QUESTIONS))


def headline_findings(spark: SparkSession, root: str) -> DataFrame:
    """Return the five headline findings of a stored warehouse by ``section`` and ``row_no``."""
    read_table = Warehouse(spark, root).table
    international_markets = markets.filter_international(
        read_table("country_performance")
    )
    best_sellers = products.top_products(read_table("product_performance"), 5)
    sections = {
        "MONTHS": _rank_by_revenue(
            trends.peak_months(read_table("monthly_performance"))
        ),
        "COUNTRIES": _rank_by_revenue(markets.top_markets(international_markets, 5)),
        "RFM": _rank_by_revenue(segments.segment_summary(read_table("rfm_segments"))),
        "RETENTION": _with_row_number(
            retention.weighted_retention(read_table("cohort_retention")), "cohort_index"
        ),
        "PRODUCTS": _rank_by_revenue(best_sellers).select(
            "row_no", "product_description", "revenue", "units_sold"
        ),
    }
    return union_all(
        _unpivot_cells(df, "section", name, "row_no") for name, df in sections.items()
    )


def dashboard_datasets(
    spark: SparkSession, exports_path: str, horizon: int = retention.EARLY_MONTHS
) -> DataFrame:
    """Build each dashboard ``panel`` from the exported marts, with ``label`` as the row key."""
    marts = read_marts(
        spark, exports_path, [name for name in MART_SCHEMAS if name != "data_quality"]
    )
    customers = marts["rfm_segments"]
    kpi_cards = marts["kpi_summary"].drop("units_sold", "return_value")
    international_markets = markets.top_international_markets(
        marts["country_performance"]
    )
    heat_map = retention.retention_window(marts["cohort_retention"], horizon)
    # Each panel's first column is its key.
    panels = {
        "cards": kpi_cards.selectExpr("'all' AS key", "*"),
        "monthly": marts["monthly_performance"].select("month", "revenue"),
        "markets": international_markets.select("country", "revenue"),
        "products": products.top_products(marts["product_performance"], 15).drop(
            "customers"
        ),
        "segments": segments.segment_summary(customers),
        "points": segments.customer_value_points(customers),
        "retention": heat_map.drop("max_horizon"),
    }
    return union_all(
        _unpivot_cells(_with_label(df), "panel", name, "label")
        for name, df in panels.items()
    )


def write_report_bundle(spark: SparkSession, exports_path: str, path: str) -> None:
    """Publish the report data as one JSON object, with a header row and data rows per section.

    Numeric values stay numeric and missing cells are null. Empty sections still include a header.
    """
    marts = read_marts(spark, exports_path, MART_SCHEMAS)
    sections = (
        _rank_by_revenue(marts["kpi_summary"]),
        _with_row_number(marts["monthly_performance"], "month"),
        _rank_by_revenue(markets.top_markets(marts["country_performance"])),
        _rank_by_revenue(products.top_products(marts["product_performance"])),
        _rank_by_revenue(segments.segment_profile(marts["rfm_segments"])),
        _with_row_number(
            retention.retention_matrix(marts["cohort_retention"]), "cohort_month"
        ),
        _with_row_number(marts["data_quality"], CHECK_ORDER),
    )
    section_columns = [
        _to_grid(df).scalar().alias(name)
        for name, df in zip(REPORT_SECTIONS, sections, strict=True)
    ]
    with VersionStore(spark, path).publish() as output_dir:
        spark.range(0, 1, 1, 1).select(section_columns).write.json(output_dir)


def read_report_bundle(spark: SparkSession, path: str) -> DataFrame:
    """Read the published bundle's cells by ``section``, ``row_no`` (0 = header) and ``column_no``."""
    schema = ", ".join(f"{name} array<array<variant>>" for name in REPORT_SECTIONS)
    bundle_dir = VersionStore(spark, path).current("report bundle")
    is_text = "schema_of_variant(cell) = 'STRING'"
    return (
        spark.read.schema(schema)
        .json(bundle_dir, mode="FAILFAST")
        .unpivot([], list(REPORT_SECTIONS), "section", "grid")
        .selectExpr("section", "posexplode(grid) AS (row_no, cells)")
        .selectExpr("section", "row_no", "posexplode(cells) AS (place, cell)")
        .select(
            "section",
            "row_no",
            *named(
                column_no="place + 1",
                text_value=f"if({is_text}, CAST(cell AS STRING), NULL)",
                number_value=f"if({is_text}, NULL, CAST(cell AS DOUBLE))",
            ),
        )
    )


def _with_row_number(df: DataFrame, order_by: str) -> DataFrame:
    return with_columns(df, row_no=f"row_number() OVER (ORDER BY {order_by})")


def _rank_by_revenue(df: DataFrame) -> DataFrame:
    return _with_row_number(df, f"revenue DESC, {df.columns[0]}")


def _with_label(df: DataFrame) -> DataFrame:
    key_column, *value_columns = df.columns
    return df.selectExpr(f"CAST({key_column} AS STRING) AS label", *value_columns)


def _unpivot_cells(
    df: DataFrame, section_column: str, section: str, key_column: str
) -> DataFrame:
    def build_cell_expr(column: str, dtype: str) -> str:
        text, number = (
            (column, "NULL") if dtype in ("string", "date") else ("NULL", column)
        )
        return f"'{column}', CAST({text} AS STRING), CAST({number} AS DOUBLE)"

    cells = [
        build_cell_expr(column, dtype)
        for column, dtype in df.dtypes
        if column != key_column
    ]
    stack_expr = f"stack({len(cells)}, {', '.join(cells)}) AS (column_name, text_value, number_value)"
    return df.selectExpr(f"'{section}' AS {section_column}", key_column, stack_expr)


def _to_grid(df: DataFrame) -> DataFrame:
    def to_variant_array(exprs: Sequence[str]) -> str:
        return f"array({', '.join(f'CAST({expr} AS VARIANT)' for expr in exprs)})"

    columns = [column for column in df.columns if column != "row_no"]
    collected_rows = (
        f"collect_list(struct(row_no, {to_variant_array(columns)} AS cells))"
    )
    sorted_rows = f"array_sort({collected_rows}, (a, b) -> a.row_no - b.row_no).cells"
    return df.selectExpr(
        f"concat(array({to_variant_array([repr(name) for name in columns])}), {sorted_rows})"
    )
