"""Order lifecycle streams: change data capture (CDC), stall detection and alert enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators import changes
from tillstream.operators.entities import track_pending_orders, status_marks
from tillstream.operators.json_ingest import (
    decode_typed_records,
    select_records_of_type,
)
from tillstream.operators.reviews import (
    ALERT_LOOK_AHEAD,
    ALERT_LOOK_BACK,
    enriched_alerts,
)
from tillstream.operators.validation import filter_rejected, clear_accepted_payloads
from tillstream.sources.scratch import cached, stage_to_parquet
from tillstream.sources.tables import (
    StoredTable,
    TableSpec,
    history_table,
    keyed_table,
    totals_table,
)
from tillstream.streaming.feeds import QUARANTINED_RECORD, Branch, Feed, ingest
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.merging import (
    read_prior_rows,
    matching,
    get_time_range,
    get_time_ranges_around,
)

_ORDER_STATE_SCHEMA = """
    order_id string, customer_id string, quantity int, price decimal(24,6), status string,
    changed_at timestamp
"""
CHANGE_QUARANTINE = TableSpec(
    "change_quarantine", schemas.quarantine_schema(schemas.TEXT_RECORD)
)
LATEST_CHANGES = TableSpec(
    "latest_changes",
    f"{_ORDER_STATE_SCHEMA}, op string, change_id binary, partition_no int, record_offset bigint",
)
ORDER_MIRROR = keyed_table("order_mirror", _ORDER_STATE_SCHEMA, ["order_id"])
NET_SALES = totals_table(
    "net_sales",
    "customer_id string, order_count bigint, net_sales decimal(34,6)",
    ["order_count", "net_sales"],
)

_PENDING_ORDER_SCHEMA = "order_id string, pending_since timestamp, deadline timestamp, resolved_at timestamp"
STATUS_MARKS = TableSpec(
    "status_marks",
    "order_id string, pending_since timestamp, other_at timestamp, last_seen timestamp",
)
BATCH_CLOCKS = history_table("batch_clocks", "event_time timestamp")
WAITING_ORDERS = keyed_table("waiting_orders", _PENDING_ORDER_SCHEMA, ["order_id"])
STALLED_ORDERS = keyed_table("stalled_orders", _PENDING_ORDER_SCHEMA, ["order_id"])

MIXED_QUARANTINE = TableSpec("mixed_quarantine", QUARANTINED_RECORD)
ORDER_AMOUNTS = history_table(
    "order_amounts",
    """
    partition_no int, record_offset bigint, event_time timestamp,
    order_id string, quantity int, price decimal(24,6)
    """,
    "event_time",
)
ENRICHED_ALERTS = keyed_table(
    "enriched_alerts",
    """
    partition_no int, record_offset bigint, order_id string, severity string,
    alert_time timestamp, order_time timestamp, quantity int, price decimal(24,6)
    """,
    schemas.POSITION_COLUMNS,
    "alert_time",
)


def start_order_mirror(streams: StreamGroup, records: DataFrame) -> StoredTable:
    """Merge a change feed's inserts, updates and deletes into a table of current orders."""
    (mirror,) = streams.tables(ORDER_MIRROR.name, ORDER_MIRROR)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        before, after = _split_before_and_after(batch_df)
        mirror.upsert(after, batch_id, replacing=before)

    order_updates = _stream_order_replacements(streams, ORDER_MIRROR.name, records)
    streams.start(ORDER_MIRROR.name, order_updates, merge_batch)
    return mirror


def start_net_sales(streams: StreamGroup, records: DataFrame) -> StoredTable:
    """Incrementally update each customer's active order count and net sales from a change feed."""
    (totals,) = streams.tables(NET_SALES.name, NET_SALES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.append(
            changes.compute_net_sales_delta(*_split_before_and_after(batch_df)),
            batch_id,
        )

    order_updates = _stream_order_replacements(streams, NET_SALES.name, records)
    streams.start(NET_SALES.name, order_updates, merge_batch)
    return totals


def start_stalled_order_detection(streams: StreamGroup, feed: Feed) -> StoredTable:
    """Record orders not resolved by their deadline, once the feed's event time has passed it.

    Until then they are stored in the waiting orders table, so a batch only has to read those orders.
    """
    stalled, waiting, batch_clocks = streams.tables(
        STALLED_ORDERS.name, STALLED_ORDERS, WAITING_ORDERS, BATCH_CLOCKS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = stage_to_parquet(batch_df)
        batch_clocks.append(
            updates.agg(F.max("last_seen").alias("event_time")), batch_id
        )
        is_past_deadline = (
            F.col("deadline") < get_time_range(batch_clocks.read()).latest
        )
        prior_waiting = waiting.read(before_batch=batch_id)
        overdue = prior_waiting.filter(is_past_deadline).join(
            updates, "order_id", "anti"
        )
        unresolved = updates.filter("is_unresolved").select(*stalled.columns)
        stalled_rows = unresolved.filter(is_past_deadline).unionByName(overdue)
        stalled.upsert(
            stalled_rows, batch_id, replacing=updates.filter(is_past_deadline)
        )
        stale_rows = prior_waiting.join(updates, "order_id", "semi").unionByName(
            overdue
        )
        waiting.upsert(
            unresolved.filter(~is_past_deadline), batch_id, replacing=stale_rows
        )

    status_timestamps = _pre_aggregate_batches(
        streams, STALLED_ORDERS.name, feed, Branch(STATUS_MARKS, status_marks)
    )
    streams.start(
        STALLED_ORDERS.name, track_pending_orders(status_timestamps), merge_batch
    )
    return stalled


def start_enriched_alerts(streams: StreamGroup, records: DataFrame) -> StoredTable:
    """Enrich a mixed topic's alerts with their orders' amounts, regardless of which arrives first."""
    enriched, amounts, quarantine = streams.tables(
        ENRICHED_ALERTS.name, ENRICHED_ALERTS, ORDER_AMOUNTS, MIXED_QUARANTINE
    )
    alert_columns = [*schemas.POSITION_COLUMNS, "order_id", "severity", "alert_time"]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(filter_rejected(batch_df), batch_id)
            orders = select_records_of_type(batch_df, "order")
            amounts.append(orders, batch_id)
            time_ranges = get_time_ranges_around(
                orders, "event_time", ALERT_LOOK_AHEAD, ALERT_LOOK_BACK
            )
            new_alerts = select_records_of_type(batch_df, "alert").withColumnRenamed(
                "event_time", "alert_time"
            )
            affected_alerts = read_prior_rows(
                enriched, batch_id, orders.select("order_id"), time_ranges
            )
            alerts = stage_to_parquet(
                new_alerts.select(*alert_columns)
                .union(affected_alerts.select(*alert_columns))
                .distinct()
            )
        time_ranges = get_time_ranges_around(
            alerts, "alert_time", ALERT_LOOK_BACK, ALERT_LOOK_AHEAD
        )
        candidate_orders = matching(
            amounts.read(during=time_ranges), alerts.select("order_id")
        )
        enriched.upsert(enriched_alerts(alerts, candidate_orders), batch_id)

    decoded = clear_accepted_payloads(decode_typed_records(records))
    streams.start(ENRICHED_ALERTS.name, decoded, merge_batch)
    return enriched


def _pre_aggregate_batches(
    streams: StreamGroup, query_name: str, feed: Feed, branch: Branch
) -> DataFrame:
    """Stream a branch's per-batch aggregates, so event bursts never reach the per-order state."""
    (staging_table,) = ingest(streams, feed, [branch])
    streams.catch_up()
    return streams.read_hand_off(staging_table, query_name)


def _stream_order_replacements(
    streams: StreamGroup, query_name: str, records: DataFrame
) -> DataFrame:
    def parse_and_validate(batch_df: DataFrame) -> DataFrame:
        return changes.validate_changes(changes.parse_change_feed(batch_df))

    feed = Feed(
        records,
        parse_and_validate,
        changes.usable_changes,
        LATEST_CHANGES,
        CHANGE_QUARANTINE,
    )
    branch = Branch(LATEST_CHANGES, changes.latest_changes)
    return changes.track_order_updates(
        _pre_aggregate_batches(streams, query_name, feed, branch)
    )


def _split_before_and_after(order_updates: DataFrame) -> list[DataFrame]:
    staged = stage_to_parquet(order_updates)
    return [
        changes.select_existing_orders(staged, image) for image in ("before", "after")
    ]
