"""Queries for the findings, report and dashboard, in long format (one row per cell)."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.marts.quality import CHECKS
from tillbook.plans import reports
from tillbook.queries import markets, marts, products, retention, segments, trends
from tillbook.queries.inputs import stored
from tillbook.queries.warehouse import export_marts_to_scratch
from tillbook.schemas import MART_SCHEMAS
from tillbook.storage.scratch import scratch_folder

_TEXT_COLUMNS = [
    "check_name",
    "cohort",
    "cohort_month",
    "country",
    "end_date",
    "market_type",
    "month",
    "product_description",
    "product_id",
    "segment",
    "start_date",
]


def _unpivot_sql(
    section: str, query: str, key: str, text_columns: list[str] = _TEXT_COLUMNS
) -> str:
    """Build SQL that unpivots ``query`` to one row per cell; ``key`` identifies the source row."""
    return f"""
SELECT '{section}' AS section, key, column_name,
    if(column_name IN {text_columns}, cell, NULL) AS text_value,
    if(column_name IN {text_columns}, NULL, try_cast(cell AS DOUBLE)) AS number_value
FROM (SELECT {key} AS key, COLUMNS(*)::VARCHAR FROM ({query}))
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key))))"""


def _row_number_sql(order_by: str) -> str:
    return f"(row_number() OVER (ORDER BY {order_by}))::INT"


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five headline findings from the stored marts."""
    mart_names = [
        name for name in MART_SCHEMAS if name not in ("kpi_summary", "data_quality")
    ]
    return reports.headline_findings(spark, stored(spark, data_dir, *mart_names).root)


_INTERNATIONAL_MARKETS = (
    f"FROM ({marts.COUNTRY_PERFORMANCE_SQL}) WHERE country <> 'United Kingdom'"
)
HEADLINE_FINDINGS_SQL = f"""
SELECT section, key AS row_no, column_name, text_value, number_value
FROM ({_unpivot_sql("MONTHS", trends.PEAK_MONTHS_SQL, _row_number_sql("-revenue, month"))}
UNION ALL {_unpivot_sql("COUNTRIES", _INTERNATIONAL_MARKETS, _row_number_sql("-revenue, country"))} WHERE key <= 5
UNION ALL {_unpivot_sql("RFM", segments.SEGMENT_SUMMARY_SQL, _row_number_sql("-revenue, segment"))}
UNION ALL {_unpivot_sql("RETENTION", retention.WEIGHTED_RETENTION_SQL, _row_number_sql("cohort_index"))}
UNION ALL {_unpivot_sql("PRODUCTS", products.TOP_PRODUCTS_SQL, _row_number_sql("-revenue, product_id"))}
    WHERE key <= 5 AND column_name IN ('product_description', 'revenue', 'units_sold'))"""


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive report's seven sections to a JSON bundle and read them back."""
    path = scratch_folder(spark)
    reports.write_report_bundle(
        spark, export_marts_to_scratch(spark, data_dir, MART_SCHEMAS), path
    )
    return reports.read_report_bundle(spark, path)


def _grid_sql(section: str, query: str, order_by: str) -> str:
    """Build SQL that indexes a section's cells by row and column number, with headers in row 0."""
    return f"""(
WITH header AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE {query})
)
SELECT section, key AS row_no, column_no, text_value, number_value
FROM ({_unpivot_sql(section, query, _row_number_sql(order_by))}) JOIN header USING (column_name)
UNION ALL SELECT '{section}', 0, column_no, column_name, NULL FROM header)"""


REPORT_BUNDLE_SQL = f"""{_grid_sql("kpis", marts.KPI_SUMMARY_SQL, "revenue")}
UNION ALL {_grid_sql("monthly", marts.MONTHLY_PERFORMANCE_SQL, "month")}
UNION ALL {_grid_sql("markets", markets.TOP_MARKETS_SQL, "-revenue, country")}
UNION ALL {_grid_sql("products", products.TOP_PRODUCTS_SQL, "-revenue, product_id")}
UNION ALL {_grid_sql("segments", segments.SEGMENT_PROFILE_SQL, "-revenue, segment")}
UNION ALL {_grid_sql("cohorts", retention.RETENTION_MATRIX_SQL, "cohort_month")}
UNION ALL {_grid_sql("quality", marts.DATA_QUALITY_SQL, f"list_position({CHECKS}, check_name)")}"""


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all dashboard datasets from the exported marts."""
    mart_names = [name for name in MART_SCHEMAS if name != "data_quality"]
    return reports.dashboard_datasets(
        spark, export_marts_to_scratch(spark, data_dir, mart_names)
    )


def _panel_sql(panel: str, query: str, key: str, predicate: str = "true") -> str:
    return f"{_unpivot_sql(panel, query, f'{key}::VARCHAR')} WHERE column_name <> '{key}' AND {predicate}"


_REVENUE_FILTER = "column_name = 'revenue'"
_RATES_FILTER = "column_name <> 'max_horizon'"
_TOP_15_PRODUCTS = (
    f"FROM ({products.TOP_PRODUCTS_SQL}) ORDER BY -revenue, product_id LIMIT 15"
)
DASHBOARD_DATASETS_SQL = f"""
SELECT section AS panel, key AS label, column_name, text_value, number_value
FROM ({_unpivot_sql("cards", marts.KPI_SUMMARY_SQL, "'all'")}
    WHERE column_name NOT IN ('units_sold', 'return_value')
UNION ALL {_panel_sql("monthly", marts.MONTHLY_PERFORMANCE_SQL, "month", _REVENUE_FILTER)}
UNION ALL {_panel_sql("markets", markets.TOP_INTERNATIONAL_MARKETS_SQL, "country", _REVENUE_FILTER)}
UNION ALL {_panel_sql("products", _TOP_15_PRODUCTS, "product_id", "column_name <> 'customers'")}
UNION ALL {_panel_sql("segments", segments.SEGMENT_SUMMARY_SQL, "segment")}
UNION ALL {_panel_sql("points", segments.CUSTOMER_VALUE_POINTS_SQL, "customer_id")}
UNION ALL {_panel_sql("retention", retention.RETENTION_WINDOW_SQL, "cohort", _RATES_FILTER)})"""


def business_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard business queries on the stored marts, preserving result order."""
    mart_names = [
        name for name in MART_SCHEMAS if name not in ("kpi_summary", "data_quality")
    ]
    root = stored(spark, data_dir, *mart_names).root
    return reports.business_questions(spark, root, scratch_folder(spark))


def _answer_sql(question: str, query: str, order_by: str) -> str:
    text_columns = [*_TEXT_COLUMNS, "customer_id", "rfm_score"]
    return _unpivot_sql(question, query, _row_number_sql(order_by), text_columns)


BUSINESS_QUESTIONS_SQL = f"""
SELECT section AS question, key::BIGINT AS row_no, column_name, text_value, number_value
FROM ({_answer_sql("revenue_growth", trends.REVENUE_GROWTH_SQL, "month")} UNION ALL
{_answer_sql("top_international_markets", markets.TOP_INTERNATIONAL_MARKETS_SQL, "-revenue, country")}
UNION ALL {_answer_sql("product_pareto", products.PRODUCT_PARETO_SQL, "-revenue, product_id")}
UNION ALL {_answer_sql("early_retention", retention.EARLY_RETENTION_SQL, "cohort_month, cohort_index")}
UNION ALL
{_answer_sql("at_risk_customers", segments.AT_RISK_CUSTOMERS_SQL, "-monetary_value, customer_id")})"""
