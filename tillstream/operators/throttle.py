"""Throttle notifications to at most one per customer per cooldown period.

Whether a candidate is sent depends on the previous notification, so a customer's notifications form
a chain. Chains are resolved in a single scan over sorted rows. Customers with too many candidates
for one task use pointer jumping instead, which takes O(log n) joins for a chain of length n.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, to_micros
from tillstream.operators.groups import skew_aware_left_join
from tillstream.operators.ordered import running_max, with_window_measures
from tillstream.sources.scratch import stage_to_parquet

COOLDOWN_PERIOD = HOUR
# A customer with up to this many candidates is scanned by a single task in a few seconds.
MAX_SEQUENTIAL_TIMESTAMPS = 2_000_000


def throttle_notifications(
    candidates: DataFrame,
    cooldown: timedelta = COOLDOWN_PERIOD,
    max_walked: int = MAX_SEQUENTIAL_TIMESTAMPS,
) -> DataFrame:
    """Return the distinct candidates to send, each with the number suppressed after it.

    Timestamp ties are broken by order id. Suppressed candidates do not reset the cooldown.
    """
    events = candidates.groupBy("customer_id", "event_time").agg(
        F.min("order_id").alias("order_id"), F.count("*").alias("candidates")
    )
    hot_keys = (
        candidates.groupBy("customer_id").count().filter(F.col("count") > max_walked)
    )
    if hot_keys.isEmpty():
        notifications = _throttle_sequentially(events, cooldown)
    else:
        with_counts = stage_to_parquet(
            skew_aware_left_join(events, hot_keys, ["customer_id"], "count")
        )
        regular = with_counts.filter(F.isnull("count"))
        skewed = with_counts.filter(F.isnotnull("count"))
        notifications = _throttle_sequentially(regular, cooldown).unionByName(
            _throttle_by_pointer_jumping(skewed, cooldown)
        )
    suppressed_count = (F.col("candidates") - 1).alias("held_count")
    return notifications.select(
        "customer_id", "event_time", "order_id", suppressed_count
    )


def _throttle_sequentially(events: DataFrame, cooldown: timedelta) -> DataFrame:
    cooldown_micros = to_micros(cooldown)

    def assign_notification_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_customer, last_sent_at = None, None
        for batch in batches:
            notification_times = []
            for customer, event_micros in zip(
                batch["customer_id"].to_pylist(), batch["at"].to_pylist()
            ):
                if (
                    last_sent_at is None
                    or customer != last_customer
                    or event_micros >= last_sent_at + cooldown_micros
                ):
                    last_customer = customer
                    last_sent_at = event_micros
                notification_times.append(last_sent_at)
            yield batch.append_column(
                "notice_at", pa.array(notification_times, pa.int64())
            )

    event_micros = F.unix_micros("event_time").alias("at")
    timelines = events.select("customer_id", event_micros, "order_id", "candidates")
    return (
        timelines.repartition("customer_id")
        .sortWithinPartitions("customer_id", "at")
        .mapInArrow(
            assign_notification_times, f"{timelines.schema.toDDL()}, notice_at bigint"
        )
        .groupBy("customer_id", F.timestamp_micros("notice_at").alias("event_time"))
        .agg(
            F.min_by("order_id", "at").alias("order_id"),
            F.sum("candidates").alias("candidates"),
        )
    )


def _throttle_by_pointer_jumping(events: DataFrame, cooldown: timedelta) -> DataFrame:
    """Throttle by following pointers from known notifications, doubling the stride each pass."""
    timestamps = events.select("customer_id", F.unix_micros("event_time").alias("at"))
    pointers = stage_to_parquet(_find_next_after_cooldown(timestamps, cooldown))
    notifications = timestamps.groupBy("customer_id").agg(F.min("at").alias("at"))
    while not pointers.isEmpty():
        successors = pointers.join(notifications, ["customer_id", "at"]).select(
            "customer_id", "lands_at"
        )
        notifications = stage_to_parquet(notifications.union(successors))
        next_pointers = pointers.toDF("customer_id", "lands_at", "lands_next")
        doubled = pointers.join(next_pointers, ["customer_id", "lands_at"])
        pointers = stage_to_parquet(
            doubled.select("customer_id", "at", F.col("lands_next").alias("lands_at"))
        )

    sent = notifications.select(
        "customer_id",
        F.timestamp_micros("at").alias("event_time"),
        F.lit(True).alias("is_sent"),
    )
    notification = F.when(F.col("is_sent"), F.struct("event_time", "order_id"))
    with_sent_flag = events.join(sent, ["customer_id", "event_time"], "left")
    return (
        with_window_measures(
            with_sent_flag,
            ["customer_id"],
            ["event_time"],
            notice=running_max(notification),
        )
        .groupBy("customer_id", "notice.event_time", "notice.order_id")
        .agg(F.sum("candidates").alias("candidates"))
    )


def _find_next_after_cooldown(timestamps: DataFrame, cooldown: timedelta) -> DataFrame:
    """For each timestamp, find the customer's first timestamp at least ``cooldown`` later."""
    event_micros = F.col("at")
    # Negate the timestamps so that a running maximum finds the nearest later event.
    events_and_probes = timestamps.select(
        "*",
        F.posexplode(F.array(-event_micros, -event_micros - to_micros(cooldown))).alias(
            "is_reading", "backwards"
        ),
    )
    nearest = running_max(F.when(F.col("is_reading") == 0, -event_micros))
    with_nearest = with_window_measures(
        events_and_probes, ["customer_id"], ["backwards", "is_reading"], nearest=nearest
    )
    return with_nearest.filter(
        (F.col("is_reading") == 1) & F.isnotnull("nearest")
    ).select("customer_id", "at", (-F.col("nearest")).alias("lands_at"))
