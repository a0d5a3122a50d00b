"""Streaming queries over typed orders that handle out-of-order and arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, shift_timestamp, window_number
from tillstream.functions.rules import DEFAULT_RULES, Rules
from tillstream.operators import fraud, windows
from tillstream.operators.audits import EVENT_COLUMNS
from tillstream.operators.groups import Transform, salted_join
from tillstream.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_session_fragments,
)
from tillstream.operators.sketches import merge_frequent_customers
from tillstream.operators.throttle import COOLDOWN_PERIOD, throttle_notifications
from tillstream.sources.scratch import cached, stage_to_parquet
from tillstream.sources.tables import StoredTable, TableSpec, history_table, keyed_table
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.merging import (
    matching,
    get_time_range,
    get_time_ranges_around,
)

_ATTEMPT_SCHEMA = "customer_id string, order_id string, event_time timestamp"

DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    """
    record_key string, event_time timestamp, order_id string, customer_id string, quantity int,
    price decimal(24,6), event_type string, status string, order_ts timestamp_ntz
    """,
)
PANES = keyed_table(
    "ten_second_totals",
    "window_start timestamp, order_count bigint, total_sales decimal(34,6)",
    ["window_start"],
    "window_start",
)
SLIDING_TOTALS = keyed_table(
    "sliding_totals",
    "window_start timestamp, window_end timestamp, order_count bigint, total_sales decimal(38,6)",
    ["window_start"],
    "window_start",
)
SESSIONS = keyed_table(
    "customer_sessions",
    """
    customer_id string, session_start timestamp, session_end timestamp,
    order_count bigint, total_sales decimal(34,6), is_long boolean
    """,
    ["customer_id", "session_end", "is_long"],
    "session_end",
    folders_by=["is_long"],
)
# Sessions up to this long are looked up by end time. The few longer ones are partitioned separately.
_SHORT_SESSION_THRESHOLD = 2 * HOUR
ATTEMPTS = history_table("order_attempts", _ATTEMPT_SCHEMA, "event_time")
RAPID_ALERTS = keyed_table(
    "rapid_order_alerts",
    f"{_ATTEMPT_SCHEMA}, recent_count bigint",
    ["customer_id", "order_id", "event_time"],
    "event_time",
)
NOTICE_CANDIDATES = history_table("notice_candidates", _ATTEMPT_SCHEMA, "event_time")
NOTICES = keyed_table(
    "throttled_notices",
    "customer_id string, event_time timestamp, order_id string, held_count bigint",
    ["customer_id", "event_time"],
    "event_time",
)
FREQUENT_CUSTOMERS = keyed_table(
    "frequent_customers",
    """
    summary_no int, total_rows bigint,
    counters array<struct<customer_id: string, estimated_count: bigint>>
    """,
    ["summary_no"],
)


def start_event_deduplication(streams: StreamGroup, orders: DataFrame) -> StoredTable:
    """Deduplicate events, regardless of how far apart redeliveries and retries arrive.

    The query's state is keyed by event, so each batch looks up only its own events.
    Unlike ``dropDuplicates``, an aggregation combines bursts of duplicates before the shuffle.
    """
    grouped_events = orders.withColumn("batch_time", F.current_timestamp()).groupBy(
        *EVENT_COLUMNS
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return streams.keep(DISTINCT_EVENTS, grouped_events.agg(is_new).filter("is_new"))


def start_sliding_totals(streams: StreamGroup, orders: DataFrame) -> StoredTable:
    """Maintain counts and sales of keyed orders in five-minute windows sliding every ten seconds."""
    totals, panes = streams.tables(SLIDING_TOTALS.name, SLIDING_TOTALS, PANES)
    overlap = windows.SLIDING_WINDOW - windows.COUNT_WINDOW

    def merge_batch(updated_panes: DataFrame, batch_id: int) -> None:
        with cached(updated_panes):
            panes.upsert(updated_panes, batch_id)
            earliest, latest = get_time_range(updated_panes, "window_start")
        first_start = shift_timestamp(earliest, -overlap)
        recomputed = windows.aggregate_sliding_windows(
            panes.read(first_start, shift_timestamp(latest, overlap))
        )
        totals.upsert(
            recomputed.filter(F.col("window_start").between(first_start, latest)),
            batch_id,
        )

    measures = [windows.order_count(), windows.total_sales()]
    stream = windows.aggregate_by_window(
        windows.filter_keyed_orders(orders), [], windows.COUNT_WINDOW, measures
    )
    streams.start(SLIDING_TOTALS.name, stream, merge_batch)
    return totals


def start_sessionization(streams: StreamGroup, orders: DataFrame) -> StoredTable:
    """Sessionize orders by customer; a late order extends or merges adjacent sessions."""
    (sessions,) = streams.tables(SESSIONS.name, SESSIONS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments = build_session_fragments(batch_df)
        adjacent_sessions = None
        if sessions.has_batches_before(batch_id):
            fragments = stage_to_parquet(fragments)
            adjacent_sessions = stage_to_parquet(
                _read_adjacent_sessions(sessions, batch_id, batch_df)
            )
            fragments = fragments.unionByName(adjacent_sessions.drop("is_long"))
        is_long = F.col("session_end") > shift_timestamp(
            "session_start", _SHORT_SESSION_THRESHOLD
        )
        merged = merge_sessions(fragments).withColumn("is_long", is_long)
        sessions.upsert(merged, batch_id, replacing=adjacent_sessions)

    streams.start(
        SESSIONS.name, orders.select("customer_id", "event_time", "price"), merge_batch
    )
    return sessions


def start_rapid_order_alerts(streams: StreamGroup, orders: DataFrame) -> StoredTable:
    """Upsert an alert for each order attempt in a burst; a late attempt increases later counts."""
    alerts, attempts = streams.tables(RAPID_ALERTS.name, RAPID_ALERTS, ATTEMPTS)
    span = fraud.RAPID_ORDER_SPAN
    slot = window_number("event_time", span)

    def filter_nearby_slots(
        df: DataFrame, new_attempts: DataFrame, start_offset: int
    ) -> DataFrame:
        slots = F.explode(F.sequence(slot + start_offset, slot + 1)).alias("slot")
        join_keys = new_attempts.select("customer_id", slots)
        return matching(df.withColumn("slot", slot), join_keys).drop("slot")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempts.append(fraud.deduplicate_order_attempts(batch_df), batch_id)
        if not attempts.has_batches_before(batch_id):
            alerts.upsert(fraud.detect_rapid_attempts(attempts.read()), batch_id)
            return
        # An attempt affects counts in its time slot and the next; recounting needs the prior slot too.
        recent = attempts.read(
            during=get_time_ranges_around(batch_df, "event_time", 2 * span, 2 * span)
        )
        recomputed = fraud.detect_rapid_attempts(
            stage_to_parquet(filter_nearby_slots(recent, batch_df, -1).distinct())
        )
        alerts.upsert(filter_nearby_slots(recomputed, batch_df, 0), batch_id)

    streams.start(RAPID_ALERTS.name, orders.select(*attempts.columns), merge_batch)
    return alerts


def start_throttled_notices(
    streams: StreamGroup, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> StoredTable:
    """Throttle high-value notifications to one per customer per hour; late orders revise later ones."""
    notifications, candidates = streams.tables(NOTICES.name, NOTICES, NOTICE_CANDIDATES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates.append(fraud.deduplicate_order_attempts(batch_df), batch_id)
        if not notifications.has_batches_before(batch_id):
            notifications.upsert(throttle_notifications(candidates.read()), batch_id)
            return
        # A notification is unaffected if its cooldown ends before the customer's first new candidate.
        # Replay throttling from the first affected one, or from that candidate if there is none.
        lookback_start = shift_timestamp(F.min("event_time"), -COOLDOWN_PERIOD).alias(
            "since"
        )
        affected = _read_customer_rows_since(
            notifications,
            batch_id,
            stage_to_parquet(batch_df.groupBy("customer_id").agg(lookback_start)),
        )
        events = affected.select(*batch_df.columns).union(batch_df)
        replay_starts = stage_to_parquet(
            events.groupBy("customer_id").agg(F.min("event_time").alias("since"))
        )
        replay_candidates = _read_customer_rows_since(
            candidates, batch_id + 1, replay_starts
        ).distinct()
        notifications.upsert(
            throttle_notifications(replay_candidates), batch_id, replacing=affected
        )

    stream = fraud.filter_high_value_orders(orders, rules).select(*candidates.columns)
    streams.start(NOTICES.name, stream, merge_batch)
    return notifications


def start_frequent_customers(streams: StreamGroup, orders: DataFrame) -> StoredTable:
    """Maintain a fixed-size heavy-hitters sketch of the customers with the most orders."""
    (summary,) = streams.tables(FREQUENT_CUSTOMERS.name, FREQUENT_CUSTOMERS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged = merge_frequent_customers(summary.read(before_batch=batch_id), batch_df)
        summary.upsert(merged.withColumn("summary_no", F.lit(0)), batch_id)

    streams.start(FREQUENT_CUSTOMERS.name, orders.select("customer_id"), merge_batch)
    return summary


def _read_adjacent_sessions(
    sessions: StoredTable, before_batch: int, orders: DataFrame
) -> DataFrame:
    """Read the stored sessions that these orders may extend or merge."""
    time_ranges = get_time_ranges_around(
        orders, "event_time", SESSION_GAP, SESSION_GAP + _SHORT_SESSION_THRESHOLD
    )
    since = shift_timestamp(get_time_range(orders).earliest, -SESSION_GAP)
    customers = stage_to_parquet(orders.select("customer_id").distinct())

    def build_filter(is_long: bool) -> Transform:
        in_partition = F.col("is_long") == is_long
        return lambda df: df.filter(in_partition).join(customers, "customer_id", "semi")

    short_sessions = sessions.read(
        before_batch=before_batch, narrow=build_filter(False), during=time_ranges
    )
    return short_sessions.union(
        sessions.read(since, before_batch=before_batch, narrow=build_filter(True))
    )


def _read_customer_rows_since(
    table: StoredTable, before_batch: int, start_times: DataFrame
) -> DataFrame:
    """Read the rows of each customer in ``start_times`` at or after their ``since`` timestamp."""

    def filter_by_start_time(df: DataFrame) -> DataFrame:
        joined = salted_join(df, start_times, ["customer_id"], "event_time")
        return joined.filter(F.col("event_time") >= F.col("since"))

    since = get_time_range(start_times, "since").earliest
    return stage_to_parquet(
        table.read(since, before_batch=before_batch, narrow=filter_by_start_time)
    )
