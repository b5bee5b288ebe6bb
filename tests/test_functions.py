"""Tests for decimal arithmetic (checked against exact fractions) and code and date parsing."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions import dates, headers, money, text

AMOUNTS = st.decimals(-(10**10), 10**10, places=4)
CENTS = st.decimals(-(10**10), 10**10, places=2)
RATES = st.decimals(-999, 999, places=2)


def evaluate_column_function(spark, function, schema: str, rows: list) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    return [
        value for (value,) in df.select(function(*map(F.col, df.columns))).collect()
    ]


def expected_quotient(dividend: Fraction, divisor: Decimal) -> Fraction | None:
    if divisor == 0:
        return None
    exact = dividend / Fraction(divisor)
    cents = int(abs(exact) * 100 + Fraction(1, 2))
    return Fraction(cents if exact >= 0 else -cents, 100)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, RATES), min_size=50, max_size=50))
@example([(Decimal("2.01"), Decimal(100)), (Decimal("-2.01"), Decimal(100))])
@example([(Decimal(0), Decimal(-100)), (Decimal(1), Decimal(-100))])
def test_vat_split_is_rounded_once(spark, pairs):
    schema = "amount decimal(18,4), rate decimal(5,2)"
    assert evaluate_column_function(spark, money.without_vat, schema, pairs) == [
        expected_quotient(Fraction(amount) * 100, rate + 100) for amount, rate in pairs
    ]
    assert evaluate_column_function(spark, money.vat_within, schema, pairs) == [
        expected_quotient(Fraction(amount) * Fraction(rate), rate + 100)
        for amount, rate in pairs
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=50))
@example(
    [(Decimal("1234.96"), Decimal(100000)), (Decimal("123499999.99"), Decimal(10**10))]
)
@example([(Decimal(0), Decimal(0)), (Decimal("-0.01"), Decimal(200))])
def test_percentages_are_rounded_once(spark, pairs):
    def percent(part, base):
        return money.percentage(part, base, places=2)

    assert evaluate_column_function(
        spark, percent, "part decimal(18,2), base decimal(18,2)", pairs
    ) == [expected_quotient(Fraction(part) * 100, base) for part, base in pairs]


def assert_cases(spark, function, data_type: str, cases: dict) -> None:
    results = evaluate_column_function(
        spark, function, f"value {data_type}", list(cases)
    )
    assert dict(zip(cases, results)) == cases


def test_amount_text(spark):
    cases = {
        "-1234.5": "-1234.50",
        "-0.004": "0.00",
        "1.005": "1.01",
        "1E13": "10000000000000.00",
    }
    assert_cases(
        spark,
        money.amount_text,
        "decimal(18,4)",
        {Decimal(k): v for k, v in cases.items()},
    )


def test_parse_amount(spark):
    valid_cases = {
        "1.005": "1.01",
        " -.5 ": "-0.5",
        "+7.": "7",
        "1e2": "100",
        "0" * 50 + "1": "1",
    }
    invalid_inputs = (
        "**********",
        "",
        "1,5",
        "NaN",
        "1 2",
        "1e16",
        "1e9999",
        "١",
        None,
    )
    cases = {raw: Decimal(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_cases(spark, money.parse_amount, "string", cases)


def test_zero_pad_keeps_rightmost_characters(spark):
    cases = {"7": "007", "1007": "007", "": "000", None: None}
    assert_cases(spark, lambda value: text.zero_pad(value, 3), "string", cases)


def test_whole_number(spark):
    invalid_inputs = ("9" * 19, "", " 1", "1\n", "-1", "1.0", "١")
    cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid_inputs)
    assert_cases(spark, text.whole_number, "string", cases)


def test_instalments(spark):
    cases = {" 03 ": "3", "": "0", "00": "0", "9" * 30: "9" * 30}
    assert_cases(
        spark, headers.instalments, "string", cases | dict.fromkeys(("1 2", "-1", None))
    )


def test_parse_business_date(spark):
    invalid_inputs = (
        "20230229",
        "2023011",
        "202301011",
        "2023-1-1",
        "00000101",
        "20230101\n",
    )
    cases = {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert_cases(spark, dates.parse_business_date, "string", cases)


def test_floor_to_minutes_ignores_daylight_saving_time(spark):
    cases = {datetime(2023, 3, 12, 2, 59, 59, 999_999): datetime(2023, 3, 12, 2, 30)}
    assert_cases(
        spark, lambda ts: dates.floor_to_minutes(ts, 30), "timestamp_ntz", cases
    )
