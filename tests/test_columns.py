"""Tests for column expressions: UTC timestamps, exact numeric parsing, UUIDs and order rules."""

import uuid
from datetime import UTC, datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import wire
from tests.support.compare import to_sorted_rows
from tests.support.data import create_df, make_order
from tillstream.functions import clock
from tillstream.functions.numerals import exact_decimal, whole_number
from tillstream.functions.records import name_based_uuid
from tillstream.functions.rules import DEFAULT_RULES, Rules
from tillstream.schemas import ORDER

NUMERALS = st.from_regex(
    r"[+-]?[0019]{0,11}\.?[0005]{0,5}([eE][+-]?[0-9]{0,2})?", fullmatch=True
)


def evaluate(spark, values, data_type, build_expr):
    df = create_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return df.select(build_expr(F.col("x"))).toArrow().column(0).to_pylist()


def test_time_arithmetic_ignores_session_time_zone(spark):
    # The first timestamp falls in the session time zone's DST gap; the last predates the epoch.
    naive_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 4),
        datetime(1969, 12, 31, 23, 59, 55, 7),
    ]
    utc_times = [ts.replace(tzinfo=UTC) for ts in naive_times]

    def assert_evaluates_to(build_expr, expected):
        assert evaluate(spark, utc_times, "timestamp", build_expr) == expected

    assert_evaluates_to(clock.utc_wall_clock, naive_times)
    assert_evaluates_to(lambda x: clock.ntz_to_utc(clock.utc_wall_clock(x)), utc_times)
    assert_evaluates_to(clock.utc_date, [ts.date() for ts in naive_times])
    assert_evaluates_to(clock.utc_hour_of_day, [2, 4, 23])
    assert_evaluates_to(
        lambda x: clock.shift_timestamp(x, clock.DAY),
        [x + timedelta(hours=24) for x in utc_times],
    )
    hour_starts = [x.replace(minute=0, second=0, microsecond=0) for x in utc_times]
    assert_evaluates_to(lambda x: clock.floor_time(x, clock.HOUR), hour_starts)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMERALS, min_size=40, max_size=40))
@example(
    [
        "1.500",
        "1.005",
        ".5",
        "5.",
        "1.25E+3",
        "1500e-5",
        "8.2500000000000000000001",
        "-0.00",
    ]
)
@example(["0e999", "1e999", "1e-99999999999", "1." + "0" * 60])
@example(["99999999.99", "100000000", "0" * 50 + "1"])
@example(["", ".", "e5", "NaN", "12,50", " 1", "1\n", "1d", "0x1", "١"])
def test_decimals_are_parsed_exactly_or_rejected(spark, numeric_strings):
    expected = [wire.parse_exact_decimal(text, 10, 2) for text in numeric_strings]
    assert (
        evaluate(spark, numeric_strings, "string", lambda x: exact_decimal(x, 10, 2))
        == expected
    )


def test_integer_parsing_validates_format_and_range(spark):
    valid = {"+7": 7, "-2147483648": -(2**31), "000000000000012": 12}
    invalid = ["2147483648", "1.0", "1e2", "", " 1", "1\n", "-", "١"]
    expected = [*valid.values()] + [None] * len(invalid)
    assert evaluate(spark, [*valid, *invalid], "string", whole_number) == expected


def test_name_based_uuid_matches_uuid5(spark):
    names = [f"request/{number}" for number in range(50)]
    actual = evaluate(
        spark, names, "string", lambda x: name_based_uuid(uuid.NAMESPACE_URL, x)
    )
    assert actual == [str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names]


def evaluate_rules(spark, cases, rules):
    orders_df = create_df(
        spark,
        [make_order(price=price, quantity=quantity) for price, quantity in cases],
        ORDER,
    )
    result_df = orders_df.select(
        "record_offset", rules.is_high_value(), rules.reason(), rules.severity()
    )
    return [row[1:] for row in to_sorted_rows(result_df)]


def test_rules_at_threshold_boundaries(spark):
    price_reason = "High single order value"
    quantity_reason = "High quantity order"
    total_reason = "High total order value"
    cases = {
        ("999.995", 1): (False, None, None),
        ("1000", 1): (True, None, None),
        ("4999.99", 2): (True, None, None),
        ("5000", 1): (True, price_reason, "HIGH"),
        ("9999.99", 1): (True, price_reason, "HIGH"),
        ("10000", 0): (True, price_reason, "CRITICAL"),
        ("99.999999", 100): (False, None, None),
        ("100", 100): (False, total_reason, "LOW"),
        ("1", 101): (False, quantity_reason, "MEDIUM"),
        ("5000", 101): (True, price_reason, "HIGH"),
        ("4999.99", 100): (True, total_reason, "LOW"),
        ("4999.99", 101): (True, quantity_reason, "MEDIUM"),
        ("-100", -100): (False, total_reason, "LOW"),
        ("-999999999999999999.999999", -(2**31)): (False, total_reason, "LOW"),
    }
    assert evaluate_rules(spark, cases, DEFAULT_RULES) == list(cases.values())


def test_rule_thresholds_are_configurable(spark):
    rules = Rules(high_value_price=10, price_limit=20, critical_price=30)
    actual = evaluate_rules(spark, [(10, 1), (20, 1), (30, 1)], rules)
    assert [(is_high_value, severity) for is_high_value, _, severity in actual] == [
        (True, None),
        (True, "HIGH"),
        (True, "CRITICAL"),
    ]
