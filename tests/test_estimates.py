"""Test that sketch-based estimates match exact results within their stated error bounds."""

from collections import Counter

import pytest

from tests.comparing import assert_matches_sql, connect, collect_rows
from tests.samples import Line, create_input_df
from tillbook.analyses.estimates import approx_best_sellers
from tillbook.model.cleaning import clean_lines
from tillbook.queries import estimates
from tillbook.queries.marts import RFM_SEGMENTS_SQL
from tillbook.queries.vocabulary import LINE_CTES


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).execute(f"{LINE_CTES} {query}").fetchall()


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    reference_sql = """
    SELECT grouping(period, market), coalesce(period, 'All'), coalesce(market, 'All'), count(*),
        count(DISTINCT invoice_id), count(DISTINCT customer_id)
    FROM (
        SELECT *, strftime(day, '%Y-%m') AS period, coalesce(country, 'Unknown') AS market
        FROM sales
    )
    GROUP BY CUBE (period, market)"""
    actual = sorted(collect_rows(estimates.approx_distinct_rollup(spark, data_dir)))
    for estimate, exact in zip(
        actual, sorted(run_reference_query(data_dir, reference_sql)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.04)


def test_approx_price_quantiles_are_within_error_bounds(spark, data_dir):
    from_clause = "FROM raw WHERE product_id IS NOT NULL AND unit_price > 0"
    prices_by_product = dict(
        run_reference_query(
            data_dir, f"SELECT product_id, list(unit_price) {from_clause} GROUP BY 1"
        )
    )
    actual = collect_rows(estimates.approx_product_prices(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(prices_by_product)
    for product, count, min_price, *quantiles, max_price in actual:
        prices = prices_by_product[product]
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert (
                sum(price < estimate for price in prices)
                <= (probability + 0.01) * count
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (probability - 0.01) * count
            )


def test_approx_best_sellers_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        run_reference_query(data_dir, "SELECT month, product_id FROM goods")
    )
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    actual = collect_rows(estimates.approx_best_sellers(spark, data_dir))
    actual_keys = {row[:2] for row in actual}
    assert len(actual_keys) == len(actual)
    assert actual_keys >= {
        key
        for key, count in exact_counts.items()
        if 200 * count >= monthly_totals[key[0]]
    }
    for month, product, month_lines, estimate in actual:
        assert month_lines == monthly_totals[month]
        exact_count = exact_counts[month, product]
        assert 400 * abs(estimate - exact_count) <= month_lines <= 400 * exact_count


def test_rfm_scores_are_exact_within_sketch_capacity(spark, medium_dir):
    reference_sql = f"SELECT * EXCLUDE (rfm_score) FROM ({RFM_SEGMENTS_SQL})"
    assert_matches_sql(
        estimates.approx_rfm_scores(spark, medium_dir), reference_sql, medium_dir
    )


def test_best_sellers_when_product_cardinality_exceeds_sketch_capacity(spark):
    code_expr = (
        "CASE WHEN id % 200 = 0 THEN 1 WHEN id % 500 = 1 THEN 2 ELSE 10 + id END"
    )
    stock_codes_df = spark.range(0, 400_000, 1, 8).selectExpr(
        f"string({code_expr}) AS stock_code"
    )
    default_fields = (
        create_input_df(spark, [Line()])
        .drop("stock_code")
        .selectExpr("struct(*)")
        .scalar()
    )
    lines_df = clean_lines(
        stock_codes_df.withColumn("rest", default_fields).select("stock_code", "rest.*")
    )
    (row,) = approx_best_sellers(lines_df).collect()
    assert (row.product_id, row.month_lines) == ("1", 400_000)
    assert row.approx_lines == pytest.approx(2000, abs=500)
