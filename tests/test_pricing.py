"""Test margin and elasticity edge cases and intermediate row counts on synthetic data."""

import random
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, create_raw_transactions, create_input_df
from tests.test_plans import final_plan
from tests.test_worked_examples import sale
from tillbook.analyses import pricing
from tillbook.functions.expressions import named
from tillbook.functions.money import exact_multiple, exact_units


def capture_row_counts(monkeypatch, operator_name: str, arg_index: int) -> list[int]:
    """Patch an operator and return a list that records one argument's row count on each call."""
    counts = []
    original = getattr(pricing, operator_name)

    def operator_spy(*args):
        counts.append(args[arg_index].count())
        return original(*args)

    monkeypatch.setattr(pricing, operator_name, operator_spy)
    return counts


def compute_goods_costs(spark, lines: list[Line], costs: list[tuple]) -> list[tuple]:
    markets_df = pricing.market_profitability(
        create_raw_transactions(spark, lines),
        create_input_df(spark, costs, "product_costs"),
        create_input_df(spark, [], "shipping_costs"),
    )
    return collect_rows(
        markets_df.select("country", "product_cost", "uncosted_revenue")
    )


def weekly_sales(weekly_prices: list[list[float]]) -> list[Line]:
    """Create one sale per price over consecutive weeks, alternating between Monday and Sunday."""
    return [
        Line(
            invoice_date=datetime(2024, 1, 1) + timedelta(7 * week + i % 2 * 6),
            unit_price=price,
        )
        for week, prices in enumerate(weekly_prices)
        for i, price in enumerate(prices)
    ]


def test_sales_in_same_cost_period_share_one_lookup(spark, monkeypatch):
    probe_counts = capture_row_counts(monkeypatch, "totals_as_of", 1)
    lines = [sale(f"2024-01-{day:02} 10:00") for day in range(1, 31)]
    costs = [
        (1, "10001", datetime(2023, 6, 1), 1.0),
        (2, "10001", datetime(2024, 1, 11), 2.0),
    ]
    assert compute_goods_costs(spark, lines, costs) == [(Line().country, 50.0, 0.0)]
    assert probe_counts == [2]


def test_each_sale_uses_cost_effective_at_sale_time(unusual_spark):
    cost_history = {
        "2024-01-10 12:00": 1.0,
        "2024-01-10 12:30": 2.0,
        "2024-01-20": 3.0,
        "2024-02-10": float("nan"),
        "2024-04-01": 4.0,
        "2024-09-30 23:59:59.999999": 5.0,
    }
    expected = {
        "2023-12-31": None,
        "2024-01-10 11:59:59.999999": None,
        "2024-01-10 12:00": 1.0,
        "2024-01-10 12:29": 1.0,
        "2024-01-10 12:30": 2.0,
        "2024-01-19 23:59": 2.0,
        "2024-01-20": 3.0,
        "2024-03-31 23:59": 3.0,
        "2024-04-01": 4.0,
        "2024-09-30 23:59:59": 4.0,
        "2025-01-10": 5.0,
    }
    costs = [
        (-i, "10001", datetime.fromisoformat(effective_at), cost)
        for i, (effective_at, cost) in enumerate(cost_history.items())
    ]
    # Give each sale a unique country so its cost appears in a separate output row.
    actual = compute_goods_costs(
        unusual_spark, [sale(ts, country=ts) for ts in expected], costs
    )
    assert_same_rows(
        actual, [(ts, c or 0.0, 0.0 if c else 10.0) for ts, c in expected.items()]
    )


def test_costs_include_duplicate_lines_and_never_match_nulls(spark):
    lines = [
        Line(),
        Line(),
        Line(stock_code=None),
        Line(stock_code=""),
        Line(country=None),
    ]
    lines += [Line(invoice_date=None), Line(*[None] * 8)]
    ts = datetime(2024, 1, 2)
    costs = [(1, "10001", ts, 3.0)] * 2
    costs += [(2, None, ts, 7.0), (3, "10001", None, 8.0), (4, "10001", ts, None)]
    assert compute_goods_costs(spark, lines, costs) == [(Line().country, 6.0, 20.0)]
    assert compute_goods_costs(spark, lines, []) == [(Line().country, 0.0, 40.0)]
    assert compute_goods_costs(spark, [], costs) == []


def test_exact_multiple_matches_repeated_addition(spark):
    values = [
        (value,) for value in (0.0, 4e-13, 1 / 3, 1e12 - 0.01, 1e12 + 0.1, 1e24, None)
    ]
    grouped = spark.createDataFrame(values * 7, "cost double").groupBy("cost")
    aggs = named(
        added=f"sum({exact_units('cost')})",
        multiplied=exact_multiple("cost", "count(*)"),
    )
    assert all(
        added == multiplied for _, added, multiplied in collect_rows(grouped.agg(*aggs))
    )


def test_only_weeks_without_a_majority_price_are_ranked(spark, monkeypatch):
    ranked_row_counts = capture_row_counts(monkeypatch, "exact_percentiles", 0)
    lines = weekly_sales(
        [[2.0, 2.0], [2.0, 3.0, 3.0], [2.0, 2.0, 3.0, 4.0], [4.0, 4.0]]
    )
    plan = final_plan(pricing.price_elasticity(create_raw_transactions(spark, lines)))
    assert ranked_row_counts == [3]
    assert "Exchange" not in plan.split("partial_regr_slope")[0]


def test_elasticity_matches_numpy_fit_with_or_without_majority_price(unusual_spark):
    rng = random.Random(5)
    weeks = [rng.choices([2.0, 2.5, 4.0], k=rng.randint(2, 7)) for _ in range(40)]
    log_prices = np.log([np.median(week) for week in weeks])
    log_units = np.log(list(map(len, weeks)))
    (slope, _), covariance = np.polyfit(log_prices, log_units, 1, cov=True)
    (actual,) = collect_rows(
        pricing.price_elasticity(
            create_raw_transactions(unusual_spark, weekly_sales(weeks))
        )
    )
    assert actual[1:] == pytest.approx((40, slope, covariance[0, 0] ** 0.5), abs=5e-5)


def test_elasticity_includes_duplicates_and_excludes_incomplete_lines(spark):
    lines = weekly_sales([[1.0] * 8, [2.0] * 4, [4.0] * 2])
    required = [
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
    ]
    incomplete = [lines[0]._replace(**{field: None}) for field in required]
    incomplete += [lines[0]._replace(unit_price=float("nan")), Line(*[None] * 8)]
    actual_df = pricing.price_elasticity(
        create_raw_transactions(spark, lines + incomplete)
    )
    assert collect_rows(actual_df) == [("10001", 3, -1.0, 0.0)]
    assert (
        collect_rows(
            pricing.price_elasticity(create_raw_transactions(spark, incomplete))
        )
        == []
    )


def test_perfect_fit_on_close_prices_has_zero_standard_error_in_any_week_order(spark):
    lines = []
    for code, weeks in enumerate(
        permutations([[9.99] * 9, [10.0] * 2, [10.0] * 2, [10.0] * 2])
    ):
        lines += [line._replace(stock_code=str(code)) for line in weekly_sales(weeks)]
    actual = collect_rows(
        pricing.price_elasticity(create_raw_transactions(spark, lines))
    )
    assert {row[1:] for row in actual} == {
        (4, round(np.log(2 / 9) / np.log(10 / 9.99), 4), 0.0)
    }
