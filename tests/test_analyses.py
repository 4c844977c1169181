"""Test the analyses on small inputs with hand-calculated expected results."""

from datetime import date, datetime

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, create_raw_transactions
from tillbook.analyses import audits, products, returns, segments
from tillbook.marts.rfm import segment_buyers
from tillbook.marts.sales import monthly_performance

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_repeated_orders_require_same_multiset_of_lines(spark):
    def build_order(
        invoice_no: str, stock_codes: list[str | None], **header_fields
    ) -> list[Line]:
        return [
            Line(invoice_no, stock_code, **header_fields) for stock_code in stock_codes
        ]

    lines = [
        *build_order("9", ["1", "1", None], invoice_date=datetime(2024, 1, 5, 9)),
        *build_order("2", [None, "1", "1"]),
        *build_order("other counts", ["1", None, None]),
        *build_order("other buyer", ["1", "1", None], customer_id=2),
        *build_order("next day", ["1", "1", None], invoice_date=datetime(2024, 1, 6)),
        *build_order("anonymous", ["1"], customer_id=None),
        *build_order("anonymous too", ["1"], customer_id=None),
    ]
    result_df = audits.repeated_orders(create_raw_transactions(spark, lines))
    expected = [
        ("2", 1, 3, 30.0, date(2024, 1, 5), "9", 0),
        ("next day", 1, 3, 30.0, date(2024, 1, 6), "9", 1),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_reports_months_added_or_removed_by_restatement(spark):
    versions = ([Line()], [Line(invoice_date=datetime(2024, 2, 5))])
    result_df = audits.restated_months(
        *(
            monthly_performance(create_raw_transactions(spark, lines))
            for lines in versions
        )
    )
    expected = [
        (JANUARY, 10.0, 1, 0.0, 0, -10.0, -1.0),
        (FEBRUARY, 0.0, 0, 10.0, 1, 10.0, None),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_season_can_wrap_around_year_boundary(spark):
    units_by_month = {
        (2023, 11): 500,
        (2023, 12): 30,
        (2024, 5): 35,
        (2024, 11): 35,
        (2024, 12): 500,
    }
    lines = [
        Line(quantity=units, invoice_date=datetime(*month, 3))
        for month, units in units_by_month.items()
    ]
    result_df = products.product_seasonality(create_raw_transactions(spark, lines))
    assert collect_rows(result_df) == [("10001", 100, 3, 11, 0.65)]


def test_surcharge_does_not_offset_discount(spark):
    lines = [Line(), Line(), Line(quantity=5, unit_price=8.0), Line(unit_price=30.0)]
    result_df = products.monthly_discounts(create_raw_transactions(spark, lines))
    assert collect_rows(result_df) == [(JANUARY, 90.0, 4, 1, 10.0, 0.1)]


def test_attributes_returns_to_original_sale_month(spark):
    return_dates = [datetime(2024, 1, 4), datetime(2024, 1, 12), datetime(2024, 2, 5)]
    lines = [
        Line(quantity=10),
        *(
            Line("C2", quantity=-1, invoice_date=return_date)
            for return_date in return_dates
        ),
    ]
    result_df = returns.returns_by_sale_month(create_raw_transactions(spark, lines))
    assert collect_rows(result_df) == [(JANUARY, 100.0, 2, 20.0, 0.1, 0.1, 0.2)]


def test_net_monetary_score_excludes_cancelled_orders(spark):
    sales = [
        Line(str(customer_id), quantity=customer_id, customer_id=customer_id)
        for customer_id in range(1, 6)
    ]
    raw_df = create_raw_transactions(
        spark, [*sales, Line("C5", quantity=-5, customer_id=5)]
    )
    result_df = segments.segments_net_of_returns(segment_buyers(raw_df), raw_df)
    scores = collect_rows(result_df.select("m_score", "net_m_score"))
    assert sorted(scores) == [(1, 2), (2, 3), (3, 4), (4, 5), (5, 1)]
