"""Window tables with bounded retention: late orders go to a side output and old windows are evicted.

An order is too late for a window if an earlier record in the same partition has an event time at or
after the window start plus its lifetime. A bad timestamp therefore cannot affect other partitions,
and results do not depend on batch boundaries for a stream in offset order. A window expires once
all partitions have reached that time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, floor_time, shift_timestamp
from tillstream.operators.lateness import summarize_window_arrivals, with_too_late_flag
from tillstream.operators.windows import COUNT_WINDOW, SALES_WINDOW, WINDOW_LIFETIME
from tillstream.schemas import ENTITY, ORDER
from tillstream.sources.scratch import cached
from tillstream.sources.tables import (
    StoredTable,
    TableSpec,
    history_table,
    totals_table,
)
from tillstream.streaming import branches
from tillstream.streaming.feeds import Branch
from tillstream.streaming.grace import ARRIVAL_SCHEMA, get_global_watermark
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.merging import get_time_range

# A long-running service evicts expired windows each time its watermark advances by this interval.
EVICTION_INTERVAL = HOUR
_WINDOW_SIZES = {"counts": COUNT_WINDOW, "sales": SALES_WINDOW}


@dataclass(frozen=True)
class Retention:
    """The window lifetime and, per feed, how many partitions must be seen before a window expires."""

    partitions: Mapping[str, int]
    lifetime: timedelta = WINDOW_LIFETIME


def _to_window_store(branch: Branch) -> Branch:
    spec = branch.table
    sum_columns = [
        name for name in ("order_count", "total_sales") if name in spec.schema
    ]
    return Branch(
        totals_table(f"live_{spec.name}", spec.schema, sum_columns, "window_start"),
        branch.derive,
    )


# Per feed: counts per key, sales per customer, and total counts used for comparison queries.
WINDOW_STORES = {
    "json": {
        "counts": _to_window_store(branches.json_counts()),
        "sales": _to_window_store(branches.json_sales()),
        "totals": _to_window_store(branches.json_totals()),
    },
    "avro": {
        "counts": _to_window_store(branches.avro_counts()),
        "sales": _to_window_store(branches.avro_sales()),
        "totals": _to_window_store(branches.avro_totals()),
    },
}
LATE_RECORDS = {
    feed: TableSpec(
        f"{feed}_late", f"{schema}, late_for_counts boolean, late_for_sales boolean"
    )
    for feed, schema in {"json": ORDER, "avro": ENTITY}.items()
}


def start_bounded_windows(
    streams: StreamGroup, feed: str, staging_table: StoredTable, retention: Retention
) -> None:
    """Maintain a feed's `WINDOW_STORES`, routing rows too late for any of them to `LATE_RECORDS`."""
    query_name = f"{feed}_live_windows"
    stores = WINDOW_STORES[feed]
    late_records, arrivals, horizons, *window_tables = streams.tables(
        query_name,
        LATE_RECORDS[feed],
        history_table(f"{feed}_window_arrivals", ARRIVAL_SCHEMA, "window_start"),
        history_table(f"{feed}_horizons", "horizon timestamp"),
        *(store.table for store in stores.values()),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.append(summarize_window_arrivals(batch_df, COUNT_WINDOW), batch_id)
        prior_horizon = get_time_range(
            horizons.read(before_batch=batch_id), "horizon"
        ).latest
        watermark = get_global_watermark(arrivals.read(), retention.partitions[feed])
        horizon = F.greatest(
            prior_horizon, shift_timestamp(watermark, -retention.lifetime)
        )
        horizons.append(_single_row_df(horizons, horizon.alias("horizon")), batch_id)

        with cached(
            _flag_late_and_expired(
                batch_df, arrivals.read(), prior_horizon, retention.lifetime
            )
        ) as flagged:
            late_records.append(
                flagged.filter("late_for_counts OR late_for_sales"), batch_id
            )
            for (store_name, branch), table in zip(stores.items(), window_tables):
                is_late = F.col(
                    "late_for_sales" if store_name == "sales" else "late_for_counts"
                )
                totals = branch.derive(flagged.filter(~is_late))
                table.append(totals.filter(~_has_expired(horizon)), batch_id)

        same_period = floor_time(horizon, EVICTION_INTERVAL).eqNullSafe(
            floor_time(prior_horizon, EVICTION_INTERVAL)
        )
        if not (
            streams.keeps_running and _single_row_df(horizons, same_period).first()[0]
        ):
            for table in (*window_tables, arrivals):
                table.expire(horizon)

    streams.start(
        query_name, streams.read_hand_off(staging_table, query_name), merge_batch
    )


def _flag_late_and_expired(
    df: DataFrame, arrivals: DataFrame, horizon: Column, lifetime: timedelta
) -> DataFrame:
    """Add a flag per window type for rows that are too late or whose window has already expired."""
    for window_type, size in _WINDOW_SIZES.items():
        aligned_arrivals = arrivals.withColumn(
            "window_start", floor_time("window_start", size)
        )
        is_late = (F.col("is_too_late") | _has_expired(horizon)).alias(
            f"late_for_{window_type}"
        )
        df = with_too_late_flag(df, aligned_arrivals, size, lifetime).select(
            *df.columns, is_late
        )
    return df


def _has_expired(horizon: Column) -> Column:
    return F.coalesce(F.col("window_start") <= horizon, F.lit(False))


def _single_row_df(table: StoredTable, value: Column) -> DataFrame:
    return table.spark.range(1, numPartitions=1).select(value)
