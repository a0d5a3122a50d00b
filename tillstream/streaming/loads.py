"""Merge daily loads into an hourly sales table, regardless of how the feed's files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY
from tillstream.operators.lateness import (
    aggregate_daily_loads,
    summarize_window_arrivals,
)
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.tables import StoredTable, TableSpec, history_table, keyed_table
from tillstream.streaming.grace import ARRIVAL_SCHEMA
from tillstream.streaming.group import StreamGroup

_MERGE_KEY = ["customer_id", "window_start"]
_SALES_SCHEMA = "customer_id string, window_start timestamp, total_sales decimal(34,6), order_count bigint"

MERGED_SALES = keyed_table(
    "merged_sales",
    f"{_SALES_SCHEMA}, load_dates array<date>",
    _MERGE_KEY,
    "window_start",
)
NEW_LOADS = TableSpec(
    "new_loads", f"{_SALES_SCHEMA}, load_date date", folders_by=("load_date",)
)
# One row per merge. A load date has several rows if its data was initially incomplete.
MERGES = history_table("merges", "load_date date, earliest_micros bigint")
DAY_ARRIVALS = history_table("day_arrivals", ARRIVAL_SCHEMA)


def merge_daily_loads(streams: StreamGroup, orders: DataFrame) -> StoredTable:
    """Incrementally merge unprocessed rows, one daily load at a time, oldest first."""
    sales, merge_log, arrivals = streams.tables(
        MERGED_SALES.name, MERGED_SALES, MERGES, DAY_ARRIVALS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each day's first offsets act as placeholders for earlier rows when computing stream time.
        day_starts = arrivals.read(before_batch=batch_id).select(
            "partition_no", "first_offset", "window_start", F.lit(None), F.lit(None)
        )
        loads = aggregate_daily_loads(batch_df.union(day_starts)).filter(
            F.isnotnull("total_sales")
        )
        loads = streams.workspace.store(NEW_LOADS, loads)
        earliest_micros = F.unix_micros(F.min("window_start")).alias("earliest_micros")
        merge_log.append(loads.groupBy("load_date").agg(earliest_micros), batch_id)
        batch_merges = sorted(merge_log.read_batch(batch_id).collect())
        first_merge_id = merge_log.read(before_batch=batch_id).count()
        for merge_id, (load_date, since_micros) in enumerate(
            batch_merges, first_merge_id
        ):
            if merge_id > sales.last_batch():
                load = loads.filter(F.col("load_date") == load_date)
                sales.upsert(
                    _add_load_to_window_totals(sales, load, since_micros), merge_id
                )
        arrivals.append(summarize_window_arrivals(batch_df, DAY), batch_id)

    stream = orders.select(*POSITION_COLUMNS, "event_time", "customer_id", "price")
    streams.start(MERGED_SALES.name, stream, merge_batch)
    return sales


def _add_load_to_window_totals(
    sales: StoredTable, load: DataFrame, since_micros: int
) -> DataFrame:
    since = F.timestamp_micros(F.lit(since_micros))
    existing = sales.read(since, narrow=lambda df: df.join(load, _MERGE_KEY, "semi"))
    load_dates = F.array_distinct(F.flatten(F.collect_list("load_dates"))).alias(
        "load_dates"
    )
    return (
        existing.unionByName(
            load.withColumn("load_dates", F.array("load_date")).drop("load_date")
        )
        .groupBy(*_MERGE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("total_sales", "order_count")),
            load_dates,
        )
    )
