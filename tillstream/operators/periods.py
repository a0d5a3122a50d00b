"""Order volume by period and period-over-period comparisons.

A period's count is the sum of the full windows that start within it. This differs from filtering
orders by event time, but matches what can be derived from the stored count table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    shift_timestamp,
    window_number,
)
from tillstream.operators.groups import skew_aware_left_join
from tillstream.operators.ordered import (
    running_count,
    running_sum,
    with_window_measures,
    with_trailing_sums,
)
from tillstream.operators.windows import COUNT_WINDOW, filter_keyed_orders, order_count
from tillstream.sources.scratch import checkpoint_dataframe

COMPARISON_PERIOD = 5 * MINUTE

# Tie-breakers that sort a timeline row before or after other rows with the same timestamp.
_BEFORE, _AFTER = -1, 1
_STEP_SCHEMA = "struct<at: timestamp, side: int, age: int>"


def change_percentage(change: Column, current: Column, previous: Column) -> Column:
    """Return the percent change if ``previous`` > 0, else 100 if ``current`` > 0, else 0."""
    return (
        F.when(previous > 0, change.cast("double") / previous.cast("double") * 100.0)
        .when(current > 0, 100.0)
        .otherwise(0.0)
    )


def with_change(df: DataFrame, measure: str) -> DataFrame:
    """Add columns describing the change from ``previous_<measure>`` to ``current_<measure>``."""
    current = F.col(f"current_{measure}")
    previous = F.col(f"previous_{measure}")
    return df.withColumns(
        {
            f"change_{measure}": current - previous,
            "change_percentage": change_percentage(
                current - previous, current, previous
            ),
            "is_increasing": current > previous,
        }
    )


def with_previous_window(
    totals: DataFrame,
    keys: Sequence[str],
    start: str,
    size: timedelta,
    value: str,
    measure: str,
) -> DataFrame:
    """Pair each window's value with the previous window's value, treating empty windows as zero.

    The window after each key's last one is included so that a drop to zero is reported.
    """
    value_type = totals.schema[value].dataType
    exploded = totals.select(
        *keys,
        value,
        F.posexplode(F.array(start, shift_timestamp(start, size))).alias("_age", start),
    )
    return exploded.groupBy(*keys, start).agg(
        *(
            F.sum(F.when(F.col("_age") == lag, F.col(value)).otherwise(0))
            .cast(value_type)
            .alias(f"{period}_{measure}")
            for lag, period in enumerate(("current", "previous"))
        )
    )


def with_recent_counts(
    counts: DataFrame, calls: DataFrame, **ranges: tuple[timedelta, timedelta]
) -> DataFrame:
    """Add an order count per named range, given as (start, end) lookbacks from the call time.

    All calls between two consecutive window starts have the same counts, so these are computed once
    per time bucket. The calls themselves are never sorted, regardless of volume.
    """
    if any(
        lookback % COUNT_WINDOW
        for lookbacks in ranges.values()
        for lookback in lookbacks
    ):
        raise ValueError("a period must be a whole number of count windows")
    start = floor_time("called_at", COUNT_WINDOW)
    time_bucket = F.when(F.col("called_at") == start, start).otherwise(
        shift_timestamp(start, COUNT_WINDOW / 2)
    )
    bucketed_calls = calls.withColumn("moment", time_bucket)
    range_totals = _compute_range_totals(
        counts, bucketed_calls.groupBy("moment").count(), ranges
    )
    return skew_aware_left_join(
        bucketed_calls, range_totals, ["moment"], "count"
    ).select(*calls.columns, *ranges)


def count_orders_by_period(
    counts: DataFrame, calls: DataFrame, durations: Sequence[timedelta]
) -> DataFrame:
    """For each call, count orders in periods of the given durations that end at the call time."""
    names = {duration // SECOND: f"last_{duration // SECOND}" for duration in durations}
    ranges = {name: (seconds * SECOND, timedelta(0)) for seconds, name in names.items()}
    periods = F.array(
        *(
            F.struct(
                F.lit(seconds).alias("period_seconds"),
                shift_timestamp("called_at", -seconds * SECOND).alias("period_start"),
                F.col("called_at").alias("period_end"),
                F.col(name).alias("order_count"),
            )
            for seconds, name in names.items()
        )
    )
    return with_recent_counts(counts, calls, **ranges).select(
        "call_id", F.inline(periods)
    )


def compare_at_calls(
    counts: DataFrame, calls: DataFrame, period: timedelta = COMPARISON_PERIOD
) -> DataFrame:
    """For each call, compare the period ending at the call time with the previous period.

    All bounds are inclusive, so a window that starts on the shared boundary counts in both periods.
    """
    period_counts = with_recent_counts(
        counts,
        calls,
        current_count=(period, timedelta(0)),
        previous_count=(2 * period, period),
    )
    return _build_comparison(period_counts, F.col("called_at"), period, "call_id")


def compare_at(
    counts: DataFrame,
    as_of: Column,
    period: timedelta = COMPARISON_PERIOD,
    overlap: bool = True,
) -> DataFrame:
    """Return one row comparing the period ending at ``as_of`` with the previous period.

    If ``overlap`` is false, a window that starts on the shared boundary counts only in the current
    period.
    """
    start = F.col("window_start")
    boundary = shift_timestamp(as_of, -period)
    in_previous = start.between(shift_timestamp(boundary, -period), boundary) & (
        (start < boundary) | overlap
    )
    period_counts = counts.agg(
        *(
            F.coalesce(F.sum(F.when(in_period, F.col("order_count"))), F.lit(0)).alias(
                name
            )
            for name, in_period in (
                ("current_count", start.between(boundary, as_of)),
                ("previous_count", in_previous),
            )
        )
    )
    return _build_comparison(period_counts, as_of, period)


def compare_point_in_time(
    orders: DataFrame, calls: DataFrame, period: timedelta = COMPARISON_PERIOD
) -> DataFrame:
    """Like `compare_at_calls`, but count an order only for calls at or after its ``stream_time``.

    An order therefore counts towards each period for an interval of call times. It is added to a
    running sum at the start of that interval and subtracted after the end. Calls are sorted into
    the same timeline to read the sum.
    """
    start = floor_time("event_time", COUNT_WINDOW)

    def build_deltas(lag: int) -> Column:
        valid_from = F.greatest("stream_time", shift_timestamp(start, lag * period))
        valid_to = shift_timestamp(start, (lag + 1) * period)
        bounds = [(valid_from, _BEFORE), (valid_to, _AFTER)]
        events = F.array(
            *(
                F.struct(ts, F.lit(side), F.lit(lag)).cast(_STEP_SCHEMA)
                for ts, side in bounds
            )
        )
        return F.when(valid_from <= valid_to, events).otherwise(F.array())

    deltas = filter_keyed_orders(orders).select(
        F.inline(F.concat(build_deltas(0), build_deltas(1)))
    )
    call_events = calls.select(
        "call_id", F.col("called_at").alias("at"), F.lit(0).alias("side")
    )
    delta_counts = deltas.groupBy(*deltas.columns).count()
    timeline = delta_counts.unionByName(call_events, allowMissingColumns=True)
    sums = {
        name: running_sum(
            F.when(F.col("age") == lag, -F.col("side") * F.col("count")).otherwise(0)
        )
        for lag, name in enumerate(("current_count", "previous_count"))
    }
    period_counts = with_window_measures(timeline, [], ["at", "side"], **sums).filter(
        F.col("side") == 0
    )
    return _build_comparison(period_counts, F.col("at"), period, "call_id")


def compute_count_trend(
    orders: DataFrame, period: timedelta = COMPARISON_PERIOD
) -> DataFrame:
    """Compare order counts between consecutive non-overlapping, epoch-aligned periods."""
    period_start = floor_time("event_time", period).alias("period_start")
    counts = filter_keyed_orders(orders).groupBy(period_start).agg(order_count())
    paired = with_previous_window(
        counts, [], "period_start", period, "order_count", "count"
    )
    return with_change(paired, "count")


def detect_surges(
    orders: DataFrame, baseline: timedelta = HOUR, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Find runs of consecutive minutes with unusually high order counts.

    Each minute must reach ``min_orders`` and ``factor`` times the per-minute mean over the
    preceding ``baseline``.
    """
    minute = floor_time("event_time", MINUTE).alias("minute")
    minute_counts = checkpoint_dataframe(orders.groupBy(minute).agg(order_count()))
    count = F.col("order_count")
    trailing_counts = with_trailing_sums(
        minute_counts, [], "minute", baseline + MINUTE, recent=count
    )
    is_surging = count * (baseline // MINUTE) >= (F.col("recent") - count) * factor
    surge_minutes = trailing_counts.filter(is_surging & (count >= min_orders))
    # Gaps and islands: minute minus row number is constant within a run, so it identifies the run.
    run_id = F.unix_micros("minute") - F.col("place") * to_micros(MINUTE)
    return (
        with_window_measures(surge_minutes, [], ["minute"], place=running_count())
        .groupBy(run_id.alias("run"))
        .agg(
            F.min("minute").alias("surge_start"),
            shift_timestamp(F.max("minute"), MINUTE).alias("surge_end"),
            F.sum(count).alias("order_count"),
            F.max(count).alias("peak_count"),
            F.min_by("minute", F.struct(-count, "minute")).alias("peak_minute"),
        )
        .drop("run")
    )


def _compute_range_totals(
    counts: DataFrame,
    time_buckets: DataFrame,
    ranges: Mapping[str, tuple[timedelta, timedelta]],
) -> DataFrame:
    """Compute each range's total as the running total at its end minus the total before its start.

    Range bounds and windows are sorted into one timeline, so the cost does not depend on range
    length. The timeline is partitioned into blocks at least as long as the longest range, and each
    block also includes the previous block's windows.
    """
    block_length = max(DAY, *(start for start, _ in ranges.values()))
    window_block = window_number("at", block_length)
    bounds = (
        F.struct(
            F.lit(name).alias("range"),
            shift_timestamp("moment", -lookback).alias("at"),
            F.lit(side).alias("side"),
        )
        for name, lookbacks in ranges.items()
        for lookback, side in zip(lookbacks, (_BEFORE, _AFTER))
    )
    windows = counts.groupBy(F.col("window_start").alias("at")).agg(
        F.lit(0).alias("side"), F.sum("order_count").alias("orders")
    )
    windows = windows.withColumn(
        "block", F.explode(F.array(window_block, window_block + 1))
    )
    block = window_number("moment", block_length).alias("block")
    boundary_events = time_buckets.select("*", block, F.inline(F.array(*bounds)))
    running_total = F.sum("orders").over(
        Window.partitionBy("block").orderBy("at", "side")
    )
    summed = boundary_events.unionByName(windows, allowMissingColumns=True).withColumn(
        "so_far", running_total
    )
    signed_total = F.col("side") * F.coalesce("so_far", F.lit(0))
    return (
        summed.filter(F.col("side") != 0)
        .groupBy(*time_buckets.columns)
        .agg(
            *(
                F.sum(F.when(F.col("range") == name, signed_total)).alias(name)
                for name in ranges
            )
        )
    )


def _build_comparison(
    period_counts: DataFrame, as_of: Column, period: timedelta, *keys: str
) -> DataFrame:
    """Return the current and previous counts with their period bounds and change metrics."""
    with_bounds = period_counts.select(
        *keys,
        shift_timestamp(as_of, -period).alias("current_start"),
        as_of.alias("current_end"),
        "current_count",
        shift_timestamp(as_of, -2 * period).alias("previous_start"),
        shift_timestamp(as_of, -period).alias("previous_end"),
        "previous_count",
    )
    return with_change(with_bounds, "count")
