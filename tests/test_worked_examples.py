"""Hand-computed trend, customer, pricing and limit tests covering gaps, ties and boundaries."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, create_raw_transactions, create_input_df, write_tables
from tillbook.analyses import audits, pricing, products, retention, segments, trends
from tillbook.errors import SettingError
from tillbook.functions.cells import parse_moment
from tillbook.functions.money import OUT_OF_RANGE
from tillbook.learning.holdout import explode_cutoffs
from tillbook.marts.rfm import rfm_metrics
from tillbook.marts.sales import kpi_summary
from tillbook.queries.model import SHEET_DATE_FORMATS
from tillbook.queries.segments import winback_campaign_readout

HOME_COUNTRY = Line().country


def sale(moment: str, customer: int | None = 1, **changes) -> Line:
    """Create a GBP 10 sale line whose invoice ID is unique per timestamp and customer."""
    line = Line(f"{moment}/{customer}", invoice_date=datetime.fromisoformat(moment))
    return line._replace(customer_id=customer, **changes)


def month(number: int) -> date:
    return date(2024, number, 1)


def test_growth_compares_only_months_complete_in_both_years(spark):
    days = ["2023-01-02", "2023-02-28", "2024-01-15", "2024-02-01", "2024-02-29"]
    lines = [sale("2023-02-03", country="Gone"), sale("2024-02-03", country="New")]
    lines += map(sale, days)
    expected = [
        (HOME_COUNTRY, month(2), 20.0, 10.0, 2, 1, 1.0),
        ("Gone", month(2), 0.0, 10.0, 0, 1, -1.0),
        ("New", month(2), 10.0, 0.0, 1, 0, None),
    ]
    assert_same_rows(
        collect_rows(
            trends.like_for_like_growth(create_raw_transactions(spark, lines))
        ),
        expected,
    )


def test_rolling_window_drops_sales_after_28_days(spark):
    lines = [sale("2024-01-01", 1), sale("2024-01-01", 2), sale("2024-01-28", 1)]
    lines += [sale("2024-01-30", None)]
    days = sorted(
        collect_rows(
            trends.rolling_daily_performance(create_raw_transactions(spark, lines))
        )
    )
    assert len(days) == 30
    assert [day[1:] for day in days[-3:]] == [
        (10, 1, 30, 2),
        (0, 0, 10, 1),
        (10, 1, 20, 1),
    ]


def test_sales_cube_subtotals_count_distinct_orders(spark):
    lines = [Line(), Line(stock_code="POST", country=None, quantity=2)]
    cube = collect_rows(trends.sales_cube(create_raw_transactions(spark, lines)))
    assert len(cube) == 14
    assert (7, "All", "All", "All", 30.0, 3, 1, 1) in cube
    assert (1, "2024-01", "Unknown", "All", 20.0, 2, 1, 1) in cube
    assert (6, "All", "All", "Merchandise", 10.0, 1, 1, 1) in cube


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(spark):
    lines = [
        sale("2024-01-31", quantity=2),
        sale("2024-01-31", stock_code="2", unit_price=7.0),
    ]
    lines += [
        sale("2024-02-01", quantity=3, unit_price=12.0),
        sale("2024-02-01", stock_code="3"),
    ]
    lines += [sale("2024-04-01")]
    expected = [
        (month(2), 27.0, 10.0, 6.0, 10.0, -7.0, 46.0),
        (month(3), 46.0, 0.0, 0.0, 0.0, -46.0, 0.0),
        (month(4), 0.0, 0.0, 0.0, 10.0, 0.0, 10.0),
    ]
    assert_same_rows(
        collect_rows(trends.revenue_bridge(create_raw_transactions(spark, lines))),
        expected,
    )


def test_trading_hours_profile_reports_peak_per_weekday_and_hour(spark):
    timestamps = ["2024-01-07 09:00", "2024-01-07 09:59", *["2024-01-14 09:30"] * 3]
    timestamps += ["2024-01-08 10:00"]
    result = trends.trading_hours_profile(
        create_raw_transactions(spark, list(map(sale, timestamps)))
    )
    assert_same_rows(
        collect_rows(result),
        [(7, 9, 2, 3, 5, 50.0, 2, 3), (1, 10, 1, 1, 1, 10.0, 1, 1)],
    )


def test_segment_migration_uses_history_as_of_each_quarter(spark):
    lines = [
        *(sale("2024-03-31", customer) for customer in range(1, 6)),
        sale("2024-07-01", 5),
    ]
    segment_sizes = {"Promising": 2, "Loyal": 1, "At Risk": 2}
    expected = [
        (month(1), "New", segment, size) for segment, size in segment_sizes.items()
    ]
    expected += [
        (month(4), segment, segment, size) for segment, size in segment_sizes.items()
    ]
    transitions = [
        ("Promising", "Promising"),
        ("Promising", "Needs Attention"),
        ("Loyal", "At Risk"),
    ]
    transitions += [("At Risk", "At Risk"), ("At Risk", "Champions")]
    expected += [(month(7), *transition, 1) for transition in transitions]
    assert_same_rows(
        collect_rows(segments.segment_migration(create_raw_transactions(spark, lines))),
        expected,
    )


def test_second_purchase_curve_handles_right_censored_customers(spark):
    days = {1: [1, 1, 3], 2: [1, 6, 7], 3: [1], 4: [5]}
    lines = [
        sale(f"2024-01-0{day}", customer) for customer in days for day in days[customer]
    ]
    first, second = sorted(
        collect_rows(
            retention.second_purchase_curve(create_raw_transactions(spark, lines))
        )
    )
    assert (*first, *second) == pytest.approx((2, 4, 1, 0.25, 5, 2, 1, 0.625))


def test_lifetime_value_fills_empty_months_and_ignores_earlier_returns(spark):
    lines = [sale("2024-02-10", 1), sale("2024-02-10", 2, quantity=3)]
    lines += [sale(day, quantity=-1) for day in ("2024-01-31", "2024-04-01")]
    expected = [
        (0, 2, 40.0, 0.0, 20.0),
        (1, 2, 0.0, 0.0, 20.0),
        (2, 2, 0.0, 10.0, 15.0),
    ]
    result = retention.cohort_lifetime_value(create_raw_transactions(spark, lines))
    assert_same_rows(collect_rows(result), [(month(2), *row) for row in expected])


def test_customer_lapses_in_inactive_month_and_is_reactivated(spark):
    lines = [
        sale("2024-01-31"),
        sale("2024-02-01"),
        sale("2024-02-01", 2),
        sale("2024-04-01"),
    ]
    expected = [
        (month(1), 1, 0, 0, 0, 10.0, 0.0),
        (month(2), 1, 1, 0, 0, 10.0, 10.0),
        (month(3), 0, 0, 0, 2, 0.0, 0.0),
        (month(4), 0, 0, 1, 0, 0.0, 10.0),
    ]
    result = retention.customer_lifecycle_by_month(
        create_raw_transactions(spark, lines)
    )
    assert_same_rows(collect_rows(result), expected)


def test_concentration_assigns_remainder_customer_to_top_tile(spark):
    lines = [
        sale("2024-01-01", customer, quantity=qty)
        for customer, qty in enumerate([1, 6, 1])
    ]
    result = segments.customer_concentration(
        rfm_metrics(create_raw_transactions(spark, lines)), tiles=2
    )
    expected = [(1, 2, 10.0, 70.0, 0.875, 0.875), (2, 1, 10.0, 10.0, 0.125, 1.0)]
    assert_same_rows(collect_rows(result), expected)


def test_customer_is_overdue_only_beyond_twice_their_purchase_interval(spark):
    days = {1: [11, 13, 15, 17], 2: [12, 14, 16, 18], 3: [11, 12, 13], None: [21]}
    lines = [
        sale(f"2024-01-{day}", customer) for customer in days for day in days[customer]
    ]
    result = retention.overdue_buyers(create_raw_transactions(spark, lines))
    assert collect_rows(result) == [(1, 40.0, 4, 2.0, date(2024, 1, 17), 5)]


def test_campaign_deduplicates_messages_and_counts_only_sales_after_ledger_cutoff(
    spark, tmp_path
):
    ledger = [sale("2024-03-31", customer) for customer in range(1, 6)]
    sent_at = datetime(2024, 4, 2)
    feed = [(1, sent_at, *sale("2024-04-01", 5))] * 2 + [
        (2, sent_at, *sale("2024-03-31 23:59", 4))
    ]
    data_dir = write_tables(tmp_path, {"invoice_lines": ledger, "invoice_feed": feed})
    assert collect_rows(winback_campaign_readout(spark, data_dir)) == [
        (2, 0.5, 5.0, 0, None, None, None)
    ]


def test_price_outliers_are_not_used_as_list_price(spark):
    lines = [sale("2024-01-10", unit_price=2.0)] * 50
    lines += [sale("2024-02-10", unit_price=2.0, quantity=100)]
    lines += [sale("2024-02-10", unit_price=200.0)]
    lines += [
        sale("2024-03-10", stock_code="2", unit_price=price) for price in (2.0, 200.0)
    ]
    lines += [sale("2024-04-10", unit_price=price) for price in (3.0, 3.0, 3.0, 2.0)]
    lines += [sale("2024-05-10", unit_price=1.5)]
    result = sorted(
        collect_rows(products.monthly_discounts(create_raw_transactions(spark, lines)))
    )
    assert result[1] == (month(2), 400.0, 2, 0, 0.0, 0.0)
    assert [row[4] for row in result] == [0, 0, 0, 1, 0.5]


def test_demand_classification_requires_enough_complete_months(spark):
    lines = [sale(f"2024-0{number}-01", quantity=30) for number in (1, 2, 3)]
    lines += [sale("2024-04-11"), sale("2024-04-11", stock_code="2")]
    lines += [sale("2024-01-09", stock_code="3")]
    result = sorted(
        collect_rows(
            products.product_stock_classes(create_raw_transactions(spark, lines))
        )
    )
    assert [row[3:] for row in result] == [
        (3, 0.0, "X"),
        (0, None, None),
        (3, 1.4142, "Z"),
    ]


def test_margin_uses_point_in_time_cost_and_allocated_shipping(spark):
    lines = [Line(quantity=3), Line(country=None), sale("2024-01-05 09:59")]
    ts = Line().invoice_date
    costs = [
        (1, "10001", ts, 9.0),
        (2, "10001", ts, 4.0),
        (3, "10001", ts, float("nan")),
    ]
    charges = [
        (1, "1", ts, 10.0),
        (1, "1", ts, 10.0),
        (2, "1", None, -2.0),
        (3, " 1", ts, 5.0),
    ]
    result = pricing.market_profitability(
        create_raw_transactions(spark, lines),
        create_input_df(spark, costs, "product_costs"),
        create_input_df(spark, charges, "shipping_costs"),
    )
    assert collect_rows(result) == [
        (HOME_COUNTRY, "Domestic", 40, 2, 20, 12, 6, 22, 0.55, 11, 10, 1)
    ]


def test_elasticity_is_fitted_on_complete_weeks_without_outliers(spark):
    weeks = {
        "01": (1.0, 16),
        "08": (2.0, 4),
        "09": (200.0, 1),
        "21": (4.0, 1),
        "22": (2.0, 99),
    }
    lines = [
        sale(f"2024-01-{day}", unit_price=p, quantity=q)
        for day, (p, q) in weeks.items()
    ]
    lines += [sale(f"2024-01-{day}", stock_code="2") for day in weeks]
    result = pricing.price_elasticity(create_raw_transactions(spark, lines))
    assert_same_rows(
        collect_rows(result), [("10001", 3, -2.0, 0.0), ("2", 3, None, None)]
    )


def test_date_is_assigned_to_first_matching_format(spark):
    cells = [
        " 12/1/2010 8:26 ",
        "1/1/2010 8:26",
        "13/1/2010 8:26",
        "2024-01-05T10:00:00.250",
    ]
    cells += [None, "", "2023-02-29", "0000-01-01", "2024-01-01 23:59:60", "2024-1-5"]
    rows = [
        (i, *Line(*[None] * 8)._replace(invoice_date=cell))
        for i, cell in enumerate(cells)
    ]
    sheet = create_input_df(spark, rows, "invoice_sheet_rows")
    audit = audits.date_format_audit(sheet, list(SHEET_DATE_FORMATS))
    result = [row[1:] for row in sorted(collect_rows(audit))]
    assert [row[1] for row in result] == [6, 0, 0, 0, 1, 0, 0, 2, 1]
    assert result[4][3] == datetime(2024, 1, 5, 10, 0, 0, 250_000)
    assert result[7] == (
        2,
        2,
        1,
        datetime(2010, 1, 1, 8, 26),
        datetime(2010, 12, 1, 8, 26),
    )
    assert result[8][:3] == (3, 1, 0)


@pytest.mark.parametrize(
    "date_format", ["yy-MM-dd", "yyyy-MM", "yyyy-MM-dd h:mm a", "d/d/M/yyyy"]
)
def test_unsupported_date_format_is_rejected(date_format):
    with pytest.raises(SettingError):
        parse_moment("cell", [date_format])


def test_large_amounts_are_summed_and_overflow_raises(spark):
    (kpis,) = kpi_summary(
        create_raw_transactions(spark, [Line(unit_price=1e30), Line("2")])
    ).collect()
    assert (kpis.revenue, kpis.average_order_value) == (1e30, 5e29)
    for lines in ([Line(unit_price=1e33), Line("2")], [Line(quantity=2**62)] * 3):
        with pytest.raises(PySparkException, match=OUT_OF_RANGE):
            kpi_summary(create_raw_transactions(spark, lines)).collect()


def test_training_cutoffs_cover_all_available_history(spark):
    days = spark.sql("SELECT explode(array(-1000, -10, -1, 0, 10)) AS day")
    result = explode_cutoffs(days, "day", 10).groupBy("day").max("periods_back")
    assert_same_rows(collect_rows(result), [(-1000, 99), (-10, 1), (-1, 1), (0, 0)])
