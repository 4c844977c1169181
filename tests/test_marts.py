"""Test the marts against hand-calculated results for an eleven-line ledger."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, create_raw_transactions, create_input_df
from tillbook.analyses import products, retention, trends
from tillbook.marts.quality import CHECKS, data_quality
from tillbook.marts.rfm import rfm_segments
from tillbook.marts.sales import kpi_summary
from tillbook.plans.model import Model
from tillbook.rules import TradingRules

UK = "United Kingdom"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
LEDGER = [
    Line("1001", "10001", "Mug", 2, datetime(2024, 1, 5, 10), 10.0, 1, UK),
    Line("1001", "POST", "Postage", 1, datetime(2024, 1, 5, 10), 5.0, 1, UK),
    Line("1002", "10002", "Lamp", 1, datetime(2024, 1, 31, 23, 59), 40.0, 2, "France"),
    Line("1003", "10001", "Mug v2", 3, datetime(2024, 2, 1), 12.0, 2, "France"),
    Line("1004", "10003", "Card", 10, datetime(2024, 2, 10, 12), 1.5, 3, "Germany"),
    Line("1005", "10002", "Lamp", 1, datetime(2024, 2, 11, 9), 40.0, None, UK),
    Line("1006", "10001", None, 1, datetime(2024, 3, 3, 15), 14.0, 1, UK),
    Line("1007", "10003", "Card", 20, datetime(2024, 3, 4, 8), 1.5, 4, None),
    Line("C1008", "10002", "Lamp", -1, datetime(2024, 3, 10, 11), 40.0, 2, "France"),
    Line("1009", "10003", "Card", 5, datetime(2024, 3, 5, 8), 0.0, 5, "Germany"),
    Line(None, "10003", "Card", 1, datetime(2024, 3, 20, 8), 1.5, 6, "Spain"),
]
EXPECTED = {
    "dim_country": [
        (1, "France", "International"),
        (2, "Germany", "International"),
        (3, "Spain", "International"),
        (4, UK, "Domestic"),
    ],
    "dim_product": [
        ("10001", "Mug v2", 12.0, "Merchandise"),
        ("10002", "Lamp", 40.0, "Merchandise"),
        ("10003", "Card", 1.5, "Merchandise"),
        ("POST", "Postage", 5.0, "Service or adjustment"),
    ],
    "kpi_summary": [
        (200.0, 7, 4, 28.57, 39, 40.0, 0.2, date(2024, 1, 5), date(2024, 3, 4))
    ],
    "monthly_performance": [
        (JANUARY, 65.0, 2, 2, 4, 32.5),
        (FEBRUARY, 91.0, 3, 2, 14, 30.33),
        (MARCH, 44.0, 2, 2, 21, 22.0),
    ],
    "country_performance": [
        (UK, "Domestic", 79.0, 3, 1, 26.33, 0.4647),
        ("France", "International", 76.0, 2, 1, 38.0, 0.4471),
        ("Germany", "International", 15.0, 1, 1, 15.0, 0.0882),
    ],
    "product_performance": [
        ("10002", "Lamp", 2, 80.0, 2, 1),
        ("10001", "Mug v2", 6, 70.0, 3, 2),
        ("10003", "Card", 30, 45.0, 2, 2),
    ],
    "rfm_segments": [
        (2, 39, 2, 76.0, 2, 4, 4, "244", "At Risk"),
        (1, 8, 2, 39.0, 4, 3, 3, "433", "Loyal"),
        (4, 7, 1, 30.0, 5, 2, 2, "522", "Promising"),
        (3, 30, 1, 15.0, 3, 1, 1, "311", "Needs Attention"),
    ],
    "cohort_retention": [
        (JANUARY, JANUARY, 0, 2, 2, 1.0),
        (JANUARY, FEBRUARY, 1, 2, 1, 0.5),
        (JANUARY, MARCH, 2, 2, 1, 0.5),
        (FEBRUARY, FEBRUARY, 0, 1, 1, 1.0),
        (MARCH, MARCH, 0, 1, 1, 1.0),
    ],
    "data_quality": list(
        zip(CHECKS, [11.0, 1.0, 1.0, 1.0, 1.0, 10.0, 0.0, 0.0], strict=True)
    ),
}


@pytest.fixture(scope="module")
def model(spark) -> Model:
    return Model(create_input_df(spark, LEDGER))


@pytest.mark.parametrize("table", EXPECTED)
def test_table_matches_expected_rows(model, table):
    assert_same_rows(collect_rows(model.table(table)), EXPECTED[table])


def test_revenue_growth_is_month_over_month(model):
    growth_df = trends.revenue_growth(model.table("monthly_performance"))
    assert [row[-1] for row in sorted(collect_rows(growth_df))] == [None, 0.4, -0.5165]


def test_pareto_excludes_product_that_exceeds_share_threshold(model):
    mart_df = model.table("product_performance")
    shares = {row[0]: row[-1] for row in collect_rows(products.product_pareto(mart_df))}
    assert shares == {"10002": 80 / 195, "10001": 150 / 195}
    assert products.product_pareto(mart_df, share=0.4).isEmpty()


def test_weighted_retention_does_not_fill_gaps(model):
    rates_df = retention.weighted_retention(model.table("cohort_retention"))
    assert dict(collect_rows(rates_df)) == {0: 1.0, 1: 0.5, 2: 0.5}


def test_retention_window_is_capped_at_twelve_months(spark):
    invoice_dates = [datetime(2023, 1, 9), datetime(2024, 1, 9), datetime(2024, 2, 9)]
    lines = [Line(invoice_date=day) for day in invoice_dates]
    mart_df = Model(create_input_df(spark, lines)).table("cohort_retention")
    (row,) = retention.retention_window(mart_df, horizon=13).collect()
    assert (row.cohort, row.max_horizon, row.month_12, row.month_13) == (
        "2023-01",
        12,
        1.0,
        None,
    )


def test_return_kpis_are_null_without_returns_and_sales_kpis_without_sales(spark):
    (sales_kpis,) = kpi_summary(create_raw_transactions(spark, LEDGER[:8])).collect()
    assert (sales_kpis.return_value, sales_kpis.return_value_rate) == (None, None)
    return_kpis = collect_rows(kpi_summary(create_raw_transactions(spark, LEDGER[8:])))
    assert return_kpis == [(None, 0, 0, None, None, 40.0, None, None, None)]


def test_orphan_keys_are_counted_against_given_dimensions(spark, model):
    lines = [Line(customer_id=99)] * 2
    lines += [Line(customer_id=None, stock_code=None), Line(stock_code="9")]
    df = create_raw_transactions(spark, lines)
    checks_df = data_quality(
        df, df, model.table("dim_customer"), model.table("dim_product")
    )
    counts = dict(collect_rows(checks_df))
    assert (counts["orphan_customer_keys"], counts["orphan_product_keys"]) == (2, 2)


def test_foreign_keys_do_not_match_nulls_or_other_dimension(spark):
    df = create_raw_transactions(
        spark, [Line(customer_id=7, stock_code="8"), Line(stock_code=None)]
    )
    customers_df = spark.createDataFrame(
        [(1,), (1,), (8,), (None,)], "customer_id bigint"
    )
    products_df = spark.createDataFrame([("7",), (None,)], "product_id string")
    counts = dict(collect_rows(data_quality(df, df, customers_df, products_df)))
    assert (counts["orphan_customer_keys"], counts["orphan_product_keys"]) == (1, 2)
    assert counts["modeled_fact_rows"] == 2


def test_home_market_and_merchandise_pattern_are_configurable(spark):
    model = Model(
        create_input_df(spark, LEDGER),
        TradingRules("France", merchandise_pattern=r"^\D"),
    )
    markets = dict(row[:2] for row in collect_rows(model.table("country_performance")))
    assert markets["France"] == "Domestic"
    assert [row[0] for row in collect_rows(model.table("product_performance"))] == [
        "POST"
    ]


def test_segment_sizes_over_all_score_combinations(spark):
    scores = (
        "id div 25 + 1 AS r_score",
        "id div 5 % 5 + 1 AS f_score",
        "id % 5 + 1 AS m_score",
    )
    sizes_df = (
        rfm_segments(spark.range(125).selectExpr(*scores)).groupBy("segment").count()
    )
    assert dict(collect_rows(sizes_df)) == {
        "Champions": 8,
        "Loyal": 37,
        "Promising": 20,
        "At Risk": 30,
        "Hibernating": 10,
        "Needs Attention": 20,
    }
