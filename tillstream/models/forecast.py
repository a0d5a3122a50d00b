"""Forecast hourly order counts by scaling the intraday profile by recent daily volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import EPOCH, HOUR, to_micros, window_number
from tillstream.sources.scratch import checkpoint_dataframe

_HOURS_PER_DAY = 24


def forecast_day(orders: DataFrame, day: date, level_days: int = 3) -> DataFrame:
    """Return actual and forecast order counts for all 24 hours of a UTC day.

    The forecast uses only earlier days and is robust to one-off spikes: the profile excludes each
    hour's busiest day, and the level is the median daily total over the last ``level_days``.
    """
    first_hour = (day - EPOCH.date()).days * _HOURS_PER_DAY
    hour, count = F.col("hour"), F.col("count")
    hourly_counts = checkpoint_dataframe(
        orders.groupBy(
            (window_number("event_time", HOUR) - first_hour).alias("hour")
        ).count()
    )
    history = hourly_counts.filter(hour < 0)
    daily_totals = history.groupBy(F.floor(hour / _HOURS_PER_DAY).alias("day")).agg(
        F.sum(count).alias("total")
    )
    day_count, level = daily_totals.agg(
        F.count("*"), F.median(F.when(F.col("day") >= -level_days, F.col("total")))
    ).first()
    peak_count = F.max(count) if day_count >= 3 else 0
    hourly_profile = history.groupBy(
        F.pmod(hour, F.lit(_HOURS_PER_DAY)).alias("hour")
    ).agg((F.sum(count) - peak_count).alias("weight"))
    forecast = F.try_divide("weight", hourly_profile.agg(F.sum("weight")).scalar()) * (
        level or 0
    )
    return (
        orders.sparkSession.range(_HOURS_PER_DAY)
        .toDF("hour")
        .join(hourly_counts.filter(hour.between(0, _HOURS_PER_DAY - 1)), "hour", "left")
        .join(hourly_profile, "hour", "left")
        .select(
            F.timestamp_micros((hour + first_hour) * to_micros(HOUR)).alias(
                "window_start"
            ),
            F.coalesce(count, F.lit(0)).alias("actual_count"),
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_count"),
        )
    )
