"""Tests for column expressions on synthetic input, including deliberately malformed values."""

import csv
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymark.functions.dates import epoch_to_date, parse_date
from daymark.functions.fields import line_content, split_fields
from daymark.functions.numbers import (
    digit_count,
    parse_number,
    parse_volume,
    percent_ticks,
    shift_right,
)
from daymark.functions.text import ascii_upper, decode_windows_1252, fold_to_ascii
from daymark.model import PRICE_TYPE
from tests.support import make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, {"value": data_type}, [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_sql_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_split_fields_handles_csv_quoting(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        ' "say ""hi""",c': ['say "hi"', "c"],
        '5" disk,c': ['5" disk', "c"],
        'a,"never, closed': ["a", "never, closed"],
    }
    assert_cases(spark, split_fields, cases)


def test_split_fields_ignores_quoting_for_non_comma_delimiters(spark):
    assert_cases(
        spark, lambda line: split_fields(line, "|"), {'"a|b"|c,d': ['"a', 'b"', "c,d"]}
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    lines=st.lists(st.text('a ,"', min_size=1, max_size=12), min_size=40, max_size=40)
)
def test_split_fields_matches_stdlib_csv_reader(spark, lines):
    expected_rows = [next(csv.reader([line], skipinitialspace=True)) for line in lines]
    for actual, expected in zip(evaluate(spark, split_fields, lines), expected_rows):
        assert [field.strip() for field in actual] == [
            field.strip() for field in expected
        ]


def test_split_fields_handles_very_large_quoted_field(spark):
    assert evaluate(spark, split_fields, ['"' + 'a,""' * 200_000 + '",b']) == [
        ['a,"' * 200_000, "b"]
    ]


def test_line_content_strips_only_one_trailing_carriage_return(spark):
    assert_cases(
        spark, line_content, {"a\r": "a", "a\r\r": "a\r", "\ra": "\ra", "": ""}
    )


@pytest.mark.usefixtures("any_sql_mode")
def test_parse_number_rounds_and_rejects_malformed_or_overflowing_values(spark):
    invalid_inputs = [
        "",
        "-",
        "N.A.",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1,000",
        "1\n",
        "99999999.99995",
    ]
    valid_cases = {
        "007": Decimal(7),
        "1.23455": Decimal("1.2346"),
        "-1.23455": Decimal("-1.2346"),
    }
    assert_cases(spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.usefixtures("any_sql_mode")
def test_parse_volume_accepts_only_integers_in_bigint_range(spark):
    cases = {
        "700": 700,
        "700.00": 700,
        "-3": -3,
        "700.5": None,
        str(2**63 - 1): 2**63 - 1,
        f"{2**63}.0": None,
    }
    assert_cases(spark, parse_volume, cases)


@pytest.mark.usefixtures("any_sql_mode")
def test_parse_date_requires_known_format_and_valid_date(spark):
    invalid_inputs = [
        "29-Feb-2023",
        "29-Feb-1500",
        "1-Foo-2024",
        "2024-1-2",
        "0000-01-01",
        "1-Jan-2024 x",
        "1-Jan-024",
    ]
    valid_cases = {
        "2024-01-02": date(2024, 1, 2),
        "2-jAN-2024": date(2024, 1, 2),
        "29-Feb-96": date(2096, 2, 29),
    }
    formats = ("yyyy-MM-dd", "d-MMM-yyyy", "d-MMM-yy")
    assert_cases(
        spark,
        lambda text: parse_date(text, *formats),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_epoch_to_date_rolls_over_at_local_midnight(spark):
    cases = {1514831399: date(2018, 1, 1), 1514831400: date(2018, 1, 2), 10**18: None}
    assert_cases(
        spark, lambda seconds: epoch_to_date(seconds, "Asia/Kolkata"), cases, "bigint"
    )


def test_names_fold_to_ascii(spark):
    assert_cases(
        spark,
        fold_to_ascii,
        {"Café Ñandú’s “ệ” – —": 'Cafe Nandu\'s "e" - -', "Øß®\xa0𝄞": "?????"},
    )


def test_ascii_upper_preserves_non_ascii_characters(spark):
    assert_cases(spark, ascii_upper, {"aéßız": "AéßıZ"})


def test_windows_1252_is_decoded(spark):
    assert_cases(
        spark,
        decode_windows_1252,
        {"Café’s – €".encode("cp1252"): "Café’s – €"},
        "binary",
    )


def test_percent_ticks_rounds_half_away_from_zero(spark):
    cases = {200.0001: 1, 199.9999: -1, 200: 0, 99999999.9999: 499999000000}
    assert_cases(
        spark,
        lambda new_price: percent_ticks(F.lit(200).cast(PRICE_TYPE), new_price),
        cases,
        PRICE_TYPE,
    )


def test_digits_are_counted_after_rounding(spark):
    assert_cases(spark, digit_count, {9.4: 1, 9.5: 2, 99.0: 2, 99.5: 3}, "double")


def test_shift_right_uses_exact_decimal_arithmetic(spark):
    cases = {
        0: Decimal("99999999.9995"),
        1: Decimal("10000000"),
        12: Decimal("0.0001"),
        40: Decimal(0),
    }
    price = F.lit(Decimal("99999999.9995"))
    assert_cases(
        spark, lambda digits: shift_right(price, digits.cast("int")), cases, "bigint"
    )
