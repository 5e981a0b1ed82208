"""Tests for column expressions. All malformed input is synthetic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.functions import col, lit, timestamp_micros, transform

from remitlake.functions import money, text, times
from remitlake.functions.payments import is_customer_account
from tests.builders import at, make_df


def evaluate(spark, expression, values, dtype="string") -> dict:
    return dict(
        make_df(spark, [(v,) for v in values], f"v {dtype}")
        .select("v", expression)
        .collect()
    )


def test_customer_accounts_are_positive_ascii_decimals(spark):
    valid = ["7", "007", "+7", " 7 ", "7.0", "7.", "0.5", ".5", "0.001", "9" * 20]
    invalid = [
        "0",
        "000",
        "0.0",
        "-7",
        "",
        " ",
        ".",
        "+",
        "1e3",
        "NaN",
        "4 1",
        "4-1",
        "7\n",
        "\t7",
        "٧",
    ]
    expected = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
        None: None,
    }
    assert evaluate(spark, is_customer_account("v"), expected) == expected


def test_split_record_follows_csv_quoting_rules(spark):
    long_field = 'a"",' * 20_000
    expected = {
        "a, b ,": ["a", " b ", None],
        '"a,b","c""d",""': ["a,b", 'c"d', None],
        '"""",x': ['"', "x"],
        'back\\,"slash\\"': ["back\\", "slash\\"],
        '5" disk,x': ['5" disk', "x"],
        'a,"unclosed': None,
        '"closed"early,x': None,
        f'"{long_field}",x': [long_field.replace('""', '"'), "x"],
    }
    fields = transform(text.split_record(col("v")), lambda field: text.unquote(field))
    assert evaluate(spark, fields, expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        "",
        " 1",
        "1 ",
        "1,5",
        "--3",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "0x1p3",
        "1d",
        ".",
    ]
    expected = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "2.5E+03": 2500.0,
    } | dict.fromkeys(invalid)
    assert evaluate(spark, text.parse_number(col("v")), expected) == expected


def test_parse_time_accepts_only_valid_complete_timestamps(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00.5",
        "2024-01-01 00:00:00.000001",
    ]
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00Z",
        "0000-01-01 10:00:00",
    ]
    expected = {value: at(value) for value in valid} | dict.fromkeys(invalid)
    assert evaluate(spark, text.parse_time(col("v")), expected) == expected


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_time = times.time_literal(at("2024-03-10 02:30:00.250001"))
    result = spark.range(1).select(
        times.format_seconds(dst_gap_time),
        times.seconds_between(times.time_literal(at("2024-03-10 01:30")), dst_gap_time),
        times.week_of(dst_gap_time),
        times.weekday_of(dst_gap_time),
        times.to_utc_timestamp_ntz(timestamp_micros(times.epoch_micros(dst_gap_time))),
    )
    assert tuple(result.first()) == (
        "2024-03-10 02:30:00",
        3600.250001,
        date(2024, 3, 4),
        7,
        datetime(2024, 3, 10, 2, 30, 0, 250001),
    )


def test_money_sums_are_exact_and_do_not_overflow(spark):
    groups = {
        "cancels": [0.1, 0.2, -0.3],
        "huge": [1e300, 1e300],
        "fine": [1e-9],
        "none": [None],
    }
    df = make_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v double",
    )
    sums = dict(df.groupBy("k").agg(money.sum_money(col("v"))).collect())
    assert sums == {"cancels": 0.0, "huge": 2e300, "fine": 1e-9, "none": None}


def test_half_cents_round_away_from_zero(spark):
    expected = {1.005: 1.01, -1.005: -1.01, 2.675: 2.68, 0.004: 0.0}
    assert (
        evaluate(
            spark, money.units_to_cents(money.to_units(col("v"))), expected, "double"
        )
        == expected
    )


def test_ratios_round_half_up(spark):
    expected = {40: 1.03, 3: 13.67, 200: 0.21, 0: None}
    assert (
        evaluate(spark, money.rounded_ratio(lit(41), col("v")), expected, "long")
        == expected
    )
