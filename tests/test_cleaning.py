"""Tests for header normalization, parsing, line flags and exact arithmetic. Bad data is synthetic."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, create_raw_transactions, create_input_df
from tillbook.errors import SourceColumnsError
from tillbook.functions.cells import parse_moment, parse_number, parse_whole_number
from tillbook.functions.expressions import literal, named
from tillbook.functions.money import (
    AMOUNT_TYPE,
    OUT_OF_RANGE,
    UNITS_TYPE,
    exact,
    exact_line_units,
    exact_line_value,
    exact_units,
    line_units_parts,
    line_value_parts,
    ratio,
    round_units,
)
from tillbook.functions.text import normalize_column_name, stable_name_of, strip
from tillbook.model.cleaning import clean_lines
from tillbook.rules import TradingRules
from tillbook.sources.landed import JSON_KEYS

HEADERS = {
    "InvoiceNo": "invoice_id",
    "stockCode": "product_id",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Customer ID": "customer_id",
    "SKUCode": "sku_code",
    "Bay2Shelf": "bay2_shelf",
    " UnitPrice": "_unit_price",
    "INVOICENO": "invoiceno",
    "DÉPÔT Name": "dépôt_name",
}


def evaluate(spark, build_expr, values) -> dict:
    input_df = spark.createDataFrame([(value,) for value in values], "cell string")
    return dict(collect_rows(input_df.selectExpr("cell", build_expr("cell"))))


def test_header_normalization_matches_in_python_and_sql(spark):
    assert {header: normalize_column_name(header) for header in HEADERS} == HEADERS
    assert evaluate(spark, stable_name_of, HEADERS) == HEADERS
    assert all(normalize_column_name(name) == name for name in HEADERS.values())


def test_parses_numbers(spark):
    expected = {
        " 6 ": 6.0,
        "+2.5": 2.5,
        ".85": 0.85,
        "5.": 5.0,
        "-1.2e+01": -12.0,
        "1e-999": 0.0,
    }
    invalid_values = [None, "", ".", "-", "e5", "6d", "0x10", "1,200", "£2", "6\n"]
    invalid_values += ["NaN", "inf", "1e999"]
    expected |= dict.fromkeys([*invalid_values, "\N{FULLWIDTH DIGIT ONE}"])
    assert evaluate(spark, parse_number, expected) == expected


def test_parses_customer_ids_without_precision_loss(spark):
    expected = dict.fromkeys(
        ["5120", " 005120 ", "5120.0", "+5120.", "5.12e3", "51200e-1"], 5120
    )
    expected |= {
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "0e999": 0,
    }
    expected |= {"0" * 50 + "7." + "0" * 50: 7, "9.223372036854775807e18": 2**63 - 1}
    expected |= dict.fromkeys(["1.5", "1." + "0" * 40 + "1", "guest"])
    expected |= dict.fromkeys(["9223372036854775808", "1e19"])
    expected |= dict.fromkeys(
        [None, "", "1e-99999999999", "1e99999999999", "1e2147483647"]
    )
    assert evaluate(spark, parse_whole_number, expected) == expected


def test_timestamp_parsing_ignores_session_time_zone(unusual_spark):
    expected = {
        "2011-12-30": datetime(2011, 12, 30),
        " 2024-02-29 23:59 ": datetime(2024, 2, 29, 23, 59),
        "2024-03-31T01:30:15": datetime(2024, 3, 31, 1, 30, 15),
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
    }
    invalid_timestamps = [
        "2023-02-29",
        "2024-01-01 24:00",
        "2024-01-01 10:00:60",
        "0000-01-01",
    ]
    unsupported_formats = [
        "2024",
        "2024-1-5",
        "2024-01-01T10:00Z",
        "13/1/2010 8:26",
        "1/2/2010",
    ]
    expected |= dict.fromkeys(invalid_timestamps + unsupported_formats)
    assert evaluate(unusual_spark, parse_moment, expected) == expected


def test_strip_removes_only_unicode_whitespace(spark):
    whitespace = "".join(
        filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x3001)]))
    )
    expected = {f"{whitespace}a b{whitespace}": "a b", whitespace: "", None: None}
    expected |= {text: text for text in ("\N{ZERO WIDTH SPACE}a", "à\x1f")}
    assert evaluate(spark, strip, expected) == expected


def test_literal_escapes_special_characters(spark):
    text = 'it\'s a \\d "${spark.app.name}" 100%_\n'
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_derives_flags_and_measures(spark):
    nan = float("nan")
    cases = {
        ("1", 2, 10.0): (False, True, False, 20.0, 20.0, 0.0),
        ("C1", -1, 10.0): (True, False, True, -10.0, 0.0, 10.0),
        ("2", -2, 5.0): (False, False, True, -10.0, 0.0, 10.0),
        ("C2", 2, 5.0): (True, False, True, 10.0, 0.0, 0.0),
        ("c3", 2, 5.0): (False, True, False, 10.0, 10.0, 0.0),
        (" C4", 2, 5.0): (False, True, False, 10.0, 10.0, 0.0),
        ("5", -2, 0.0): (False, False, True, 0.0, 0.0, 0.0),
        ("6", 1, -5.0): (False, False, False, -5.0, 0.0, 0.0),
        ("7", -2, -5.0): (False, False, True, 10.0, 0.0, 0.0),
        ("8", None, 5.0): (False, False, False, None, 0.0, 0.0),
        ("9", 2, nan): (False, False, False, None, 0.0, 0.0),
        ("C10", -1, None): (True, False, True, None, 0.0, None),
        (None, 2, 5.0): (False, True, False, 10.0, 10.0, 0.0),
    }
    raw_df = create_raw_transactions(
        spark,
        [
            Line(invoice_no, quantity=quantity, unit_price=price)
            for invoice_no, quantity, price in cases
        ],
    )
    expected = [(case[0], *derived) for case, derived in cases.items()]
    assert_same_rows([(row[0], *row[8:]) for row in collect_rows(raw_df)], expected)


def test_spreadsheet_types_and_extra_columns_are_accepted(spark):
    row = (100, "A", " Product ", 2, "2024-01-01", 10.0, 17850.0, "France", "web")
    cleaned_df = clean_lines(
        spark.createDataFrame([row], [*JSON_KEYS, "Sales.Channel"])
    )
    assert cleaned_df.columns[8] == "sales.channel"
    expected = (
        "100",
        "A",
        "Product",
        2.0,
        datetime(2024, 1, 1),
        10.0,
        17850,
        "France",
        "web",
    )
    assert_same_rows([collect_rows(cleaned_df)[0][:9]], [expected])
    assert_same_rows(collect_rows(clean_lines(cleaned_df)), collect_rows(cleaned_df))


def test_error_identifies_missing_and_duplicate_columns(spark):
    source_df = create_input_df(spark, [Line()])
    with pytest.raises(SourceColumnsError, match="unit_price is missing"):
        clean_lines(source_df.drop("unit_price"))
    with pytest.raises(SourceColumnsError, match="customer_id is named more than once"):
        clean_lines(source_df.selectExpr("*", "1 AS CustomerID"))


def test_cancellation_prefix_is_configurable(spark):
    cleaned_df = clean_lines(
        create_input_df(spark, [Line("C1"), Line("X'1")]),
        TradingRules(cancel_prefix="X'"),
    )
    assert dict(collect_rows(cleaned_df.select("invoice_id", "is_cancelled"))) == {
        "C1": False,
        "X'1": True,
    }


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (12344999, 10**8),
        (12345, 10**5),
        (-12345, 10**5),
        (-1, 10**6),
        (10**26, 3),
        (5, 0),
    ]
    pairs += [
        (rng.randrange(-(10**9), 10**9), rng.randrange(1, 10**7)) for _ in range(300)
    ]

    def compute_expected_ratio(numerator: int, denominator: int) -> float | None:
        if denominator == 0:
            return None
        scaled_ratio = int(
            abs(Fraction(numerator, denominator)) * 10**4 + Fraction(1, 2)
        )
        return (scaled_ratio if numerator > 0 else -scaled_ratio) / 10**4

    amounts = [tuple(Decimal(term).scaleb(-6) for term in pair) for pair in pairs]
    amounts_df = spark.createDataFrame(
        amounts, "top decimal(38,6), bottom decimal(38,6)"
    )
    actual = collect_rows(amounts_df.selectExpr(ratio("top", "bottom")))
    assert_same_rows(actual, [(compute_expected_ratio(*pair),) for pair in pairs])


def test_line_value_fast_path_matches_decimal_cast(spark):
    df = spark.range(200_000).selectExpr(
        "hash(id) / pow(10, id % 13) * (id % 7) AS value"
    )
    assert df.filter(f"NOT {exact_line_value('value')} <=> {exact('value')}").isEmpty()


def test_quantity_fast_path_matches_decimal_cast(spark):
    df = spark.range(200_000).selectExpr(
        "hash(id) * pow(10, id % 31 - 9) * (id % 7) AS value"
    )
    is_mismatch = f"NOT {exact_line_units('value')} <=> {exact_units('value')}"
    assert df.filter(f"if(abs(value) < 1e26, {is_mismatch}, false)").isEmpty()
    with pytest.raises(PySparkException, match=OUT_OF_RANGE):
        df.filter(is_mismatch).isEmpty()


@pytest.mark.parametrize(
    ("split", "convert", "kind", "huge"),
    [
        (line_value_parts, exact, AMOUNT_TYPE, 5e31),
        (line_units_parts, exact_units, UNITS_TYPE, 5e25),
    ],
    ids=["values", "units"],
)
def test_split_sum_matches_decimal_sum(spark, split, convert, kind, huge):
    split_sum_expr = split("value").summed().joined(kind)
    value_expr = "if(id % 11 = 0, NULL, hash(id) % pow(10, id % 10) / pow(10, id % 13 * (id % 2)))"
    mixed_df = spark.range(100_000).selectExpr(
        "pmod(hash(id, 1), 30000) AS key", f"{value_expr} AS value"
    )
    # The sum of these rows, in millionths, overflows a 64-bit integer.
    overflow_df = spark.range(1_000_000).selectExpr("-1", "9999999D")
    large_value_df = spark.range(2).selectExpr("-2", f"if(id = 0, {huge}D, 3D)")
    grouped = mixed_df.union(overflow_df).union(large_value_df).groupBy("key")
    comparison_df = grouped.agg(
        *named(agrees=f"{split_sum_expr} <=> sum({convert('value')})")
    )
    assert comparison_df.filter("NOT agrees").isEmpty()
    with pytest.raises(PySparkException, match=OUT_OF_RANGE):
        spark.range(1).selectExpr(f"{huge * 10}D AS value").selectExpr(
            split_sum_expr
        ).collect()


def test_fractional_units_round_half_to_even(spark):
    expected = {"2.5": 2, "3.5": 4, "1.4999999": 1}
    assert (
        evaluate(spark, lambda column: round_units(exact_units(column)), expected)
        == expected
    )
