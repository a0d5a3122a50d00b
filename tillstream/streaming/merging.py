"""Shared helpers for jobs that merge micro-batches into existing tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, to_micros, window_number
from tillstream.sources.scratch import stage_to_parquet
from tillstream.sources.tables import StoredTable

TimeRanges = list[tuple[int, int]]
# A batch with more distinct hours than this is treated as a backlog and reads one covering range.
_MAX_RANGES = 128


class TimeRange(NamedTuple):
    """The earliest and latest timestamps in a batch as literal columns; null for an empty batch."""

    earliest: Column
    latest: Column


def get_time_range(df: DataFrame, time_col: Column | str = "event_time") -> TimeRange:
    """Return a batch's time range, used to prune date partitions when reading stored tables."""
    bounds = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return TimeRange(
        *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    )


def get_time_ranges_around(
    df: DataFrame, time_col: str, before: timedelta, after: timedelta
) -> TimeRanges:
    """Return the rows' time ranges, padded by ``before`` and ``after``, for ``read(during=...)``.

    There is one range per hour with data, so a late row only adds the interval around it to the scan.
    """
    bounds = F.unix_micros(F.min(time_col)) - to_micros(before), F.unix_micros(
        F.max(time_col)
    ) + to_micros(after)
    hourly_ranges = (
        df.groupBy(window_number(time_col, HOUR)).agg(*bounds).take(_MAX_RANGES + 1)
    )
    if len(hourly_ranges) > _MAX_RANGES:
        return [tuple(df.agg(*bounds).first())]
    return [(start, end) for _, start, end in hourly_ranges]


def matching(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``stored`` with ``keys`` on all columns of ``keys``.

    The keys are staged so that Spark has size statistics. It broadcasts a small key set, which
    avoids shuffling the stored rows, and falls back to a shuffle join otherwise.
    """
    return stored.join(stage_to_parquet(keys.distinct()), keys.columns, "semi").select(
        *stored.columns
    )


def read_prior_rows(
    table: StoredTable,
    batch_id: int,
    keys: DataFrame,
    time_ranges: TimeRanges | None = None,
) -> DataFrame:
    """Read the rows matching ``keys`` as they were before batch ``batch_id``."""
    return table.read(
        before_batch=batch_id, narrow=partial(matching, keys=keys), during=time_ranges
    )
