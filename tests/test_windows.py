"""Test window boundaries, period-over-period comparisons and exponential smoothing."""

from decimal import Decimal

import pytest

from tests.support.compare import to_sorted_rows
from tests.support.data import HOUR, timestamp_at, create_df, make_order
from tillstream.functions.clock import timestamp_literal
from tillstream.operators import periods, sales, windows
from tillstream.schemas import ORDER, STATS_CALL

# Expected metrics, in METRIC_COLUMNS order, keyed by call time in seconds.
COMPARISONS = {
    5: (1, 0, 1, 100.0, True),
    600: (5, 4, 1, 25.0, True),
    605: (3, 3, 0, 0.0, False),
    905: (0, 3, -3, -100.0, False),
    HOUR: (0, 0, 0, 0.0, False),
}
METRIC_COLUMNS = [
    "current_count",
    "previous_count",
    "change_count",
    "change_percentage",
    "is_increasing",
]


@pytest.fixture
def counts(spark):
    orders = [make_order(seconds) for seconds in (0, 299, 300, 309, 420, 600, 603)]
    return windows.order_counts(
        create_df(spark, [*orders, make_order(400, record_key=None)], ORDER)
    )


def test_sales_sum_price_only_in_half_open_hourly_windows(spark):
    orders = [
        make_order(0, "a", 100, 2),
        make_order(HOUR - 0.001, "a", 150, 4),
        make_order(HOUR, "a", 10, 5),
    ]
    assert to_sorted_rows(windows.customer_sales(create_df(spark, orders, ORDER))) == [
        ("a", timestamp_at(0), timestamp_at(HOUR), Decimal(250), 2),
        ("a", timestamp_at(HOUR), timestamp_at(2 * HOUR), Decimal(10), 1),
    ]


def test_compare_at_calls_counts_full_windows_with_inclusive_bounds(spark, counts):
    calls_df = create_df(
        spark,
        [{"call_id": s, "called_at": timestamp_at(s)} for s in COMPARISONS],
        STATS_CALL,
    )
    result_df = periods.compare_at_calls(counts, calls_df).select(
        "call_id", *METRIC_COLUMNS
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == COMPARISONS


@pytest.mark.parametrize("seconds", COMPARISONS)
def test_compare_at_matches_per_call_metrics(counts, seconds):
    result_df = periods.compare_at(counts, timestamp_literal(timestamp_at(seconds)))
    assert to_sorted_rows(result_df.select(*METRIC_COLUMNS)) == [COMPARISONS[seconds]]


def test_boundary_window_is_counted_once_without_overlap(counts):
    result = periods.compare_at(
        counts, timestamp_literal(timestamp_at(600)), overlap=False
    ).first()
    assert (result.current_count, result.previous_count) == (5, 2)


def test_smoothing_is_numerically_stable_over_years(spark):
    hours = [*range(0, 5000, 3), 200_000, 200_001]
    rate, previous_hour, expected = 0.0, 0, []
    for hour in hours:
        rate = 0.1 + rate * 0.9 ** (hour - previous_hour)
        previous_hour = hour
        expected.append(rate)
    rates_df = sales.smooth_order_rates(
        create_df(spark, [make_order(hour * HOUR) for hour in hours], ORDER)
    )
    assert [row[-1] for row in to_sorted_rows(rates_df)] == pytest.approx(
        expected, rel=1e-12
    )
