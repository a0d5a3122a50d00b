"""Skew-aware window functions: running aggregates and lead values over groups of any size.

A window function sorts each group in a single task, which fails when one customer or topic
partition holds a third of the data. Here, non-skewed groups use a plain window. Rows with hot keys
are range-partitioned into slices of roughly equal size; the window is evaluated within each slice
and then combined with a one-row summary of each of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.clock import to_micros, shift_timestamp, window_number
from tillstream.operators.groups import Transform, split_on_hot_keys
from tillstream.sources.scratch import checkpoint_dataframe

_SLICE = "_slice"
_GROUP = "_group"
_SPANS_PER_BLOCK = 8


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be computed per slice."""

    over: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum of ``value`` within the group, including the current row."""
    return _running_measure(F.sum, value, _null_safe_add)


def running_count() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> WindowMeasure:
    """Compute the maximum non-null value in the group up to and including the current row."""
    return _running_measure(F.max, value, F.greatest)


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over the entire group. Values must not be null."""

    def unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return WindowMeasure(
        over=lambda window: F.sum(value).over(unbounded_frame(window)),
        slice_summary=lambda order: F.sum(value),
        from_other_slices=lambda summary, slice_window: F.sum(summary).over(
            unbounded_frame(slice_window)
        )
        - summary,
        combine=_null_safe_add,
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the value in the group's next row, if any. Requires non-null values and no sort ties."""
    return WindowMeasure(
        over=lambda window: F.lead(value).over(window),
        slice_summary=lambda order: F.min_by(value, order),
        from_other_slices=lambda summary, slice_window: F.lead(summary).over(
            slice_window
        ),
        combine=F.coalesce,
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` ascending.

    Tied rows are processed one at a time, as in a ROWS frame. With no keys, all rows form one group.
    """
    return split_on_hot_keys(
        df,
        keys,
        ordinary=lambda subset: _with_windows(subset, keys, order, measures),
        hot=lambda subset: with_sliced_window_measures(subset, keys, order, **measures),
    )


def with_sliced_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Like `with_window_measures`, but always slices. The number of groups must be bounded."""
    sliced = _range_partition(df, [*keys, *order])
    slice_count = sliced.rdd.getNumPartitions()
    if slice_count <= 1:
        return _with_windows(sliced, [_SLICE, *keys], order, measures).drop(_SLICE)

    group_key = F.struct(*keys) if keys else F.lit(0)
    repartitioned = sliced.repartitionById(slice_count, _SLICE)
    partials = _with_windows(
        repartitioned, [_SLICE, *keys], order, measures
    ).withColumn(_GROUP, group_key)
    combined_cols = [
        m.combine(F.col(name), F.col(f"_{name}"))
        .cast(partials.schema[name].dataType)
        .alias(name)
        for name, m in measures.items()
    ]
    # Safe to broadcast: the row count is less than the number of slices plus the number of groups.
    carryover = _compute_slice_carryover(
        sliced.withColumn(_GROUP, group_key), order, measures
    )
    return partials.join(F.broadcast(carryover), [_SLICE, _GROUP], "left").select(
        *df.columns, *combined_cols
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    **amounts: Column,
) -> DataFrame:
    """Add per-group trailing sums over ``(t - span, t]``, where ``t`` is the current row's time.

    Unlike a sliding window frame, the cost does not depend on the number of rows in a span.
    """

    def prefix_sum_transform(group_keys: Sequence[str]) -> Transform:
        return lambda subset: _trailing_sums_from_prefix_sums(
            subset, group_keys, time_col, span, amounts
        )

    def delta_transform(group_keys: Sequence[str]) -> Transform:
        return lambda subset: _trailing_sums_from_deltas(
            subset, group_keys, time_col, span, amounts
        )

    def sum_by_time_block(hot_df: DataFrame) -> DataFrame:
        """Split hot groups into time blocks that overlap by one span, which removes most skew."""
        block_length = _SPANS_PER_BLOCK * span
        group_keys = [*keys, "_block"]
        row_block = window_number(time_col, block_length)
        last_block = window_number(shift_timestamp(time_col, span), block_length)
        exploded = hot_df.withColumn(
            "_block", F.explode(F.sequence(row_block, last_block))
        )
        summed = split_on_hot_keys(
            exploded,
            group_keys,
            prefix_sum_transform(group_keys),
            delta_transform(group_keys),
        )
        return summed.filter(F.col("_block") == row_block).drop("_block")

    return split_on_hot_keys(df, keys, prefix_sum_transform(keys), sum_by_time_block)


def _trailing_sums_from_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute trailing sums as the current running total minus the total one span earlier."""
    window = Window.partitionBy(*keys).orderBy("_at")
    current_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -to_micros(span))
    sums = {
        name: F.sum(amount).over(current_frame)
        - F.coalesce(F.sum(amount).over(expired_frame), F.lit(0))
        for name, amount in amounts.items()
    }
    return df.withColumn("_at", F.unix_micros(time_col)).withColumns(sums).drop("_at")


def _trailing_sums_from_deltas(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute trailing sums as a running sum over three events per row: add, read and subtract."""

    def build_event(delay: timedelta, sign: int) -> Column:
        event_micros = F.unix_micros(time_col) + to_micros(delay)
        return F.struct(event_micros.alias("_at"), F.lit(sign).alias("_sign"))

    sign = F.col("_sign")
    row_events = F.array(
        build_event(timedelta(0), 1),
        build_event(timedelta(0), 0),
        build_event(span, -1),
    )
    events = df.select("*", F.inline(row_events)).select(
        *keys,
        "_at",
        (sign == 0).alias("_is_reading"),
        F.when(sign == 0, F.struct(*df.drop(*keys).columns)).alias("_row"),
        *(
            F.when(sign > 0, amount).when(sign < 0, -amount).alias(f"{name}_step")
            for name, amount in amounts.items()
        ),
    )
    sums = {name: running_sum(F.col(f"{name}_step")) for name in amounts}
    summed = with_sliced_window_measures(events, keys, ["_at", "_is_reading"], **sums)
    return summed.filter("_is_reading").select(*keys, "_row.*", *amounts)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def _running_measure(
    aggregate: Callable[[Column], Column], value: Column, combine: Callable[..., Column]
) -> WindowMeasure:
    def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    return WindowMeasure(
        over=lambda window: aggregate(value).over(
            cumulative_frame(window, Window.currentRow)
        ),
        slice_summary=lambda order: aggregate(value),
        from_other_slices=lambda summary, slice_window: aggregate(summary).over(
            cumulative_frame(slice_window, -1)
        ),
        combine=combine,
    )


def _with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and tag each one with its slice id.

    The input partition id breaks ties, so even large numbers of identical rows are spread across
    slices. Checkpointing keeps the sampled range boundaries stable for all downstream uses.
    """
    partitioned = df.withColumn(_SLICE, F.spark_partition_id()).repartitionByRange(
        *order, _SLICE
    )
    return checkpoint_dataframe(partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _compute_slice_carryover(
    sliced: DataFrame, order: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """For each slice of a group, compute the other slices' contribution to each measure."""
    summaries = sliced.groupBy(_SLICE, _GROUP).agg(
        *(m.slice_summary(F.struct(*order)).alias(name) for name, m in measures.items())
    )
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carryover = {
        f"_{name}": m.from_other_slices(F.col(name), slice_window)
        for name, m in measures.items()
    }
    return summaries.withColumns(carryover).drop(*measures)
