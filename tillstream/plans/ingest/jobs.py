"""Ingestion jobs. Invalid records are quarantined unchanged with a reason and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.avro_decode import frame_schema_id
from tillstream.functions.clock import utc_date
from tillstream.functions.records import key_text, value_hex
from tillstream.operators.audits import deduplicate_records, union_with_label
from tillstream.operators.avro_ingest import to_order_events
from tillstream.operators.changes import parse_change_feed
from tillstream.operators.json_ingest import select_records_of_type
from tillstream.operators.validation import filter_rejected, clear_accepted_payloads
from tillstream.plans.common import (
    read_avro_feed,
    read_entities,
    read_json_feed,
    read_typed_records,
)
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.inputs import read_input, stream_input, stream_topic
from tillstream.sources.registry import SchemaRegistry, read_registry
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec, keyed_table
from tillstream.sources.workspace import Workspace
from tillstream.streaming import feeds
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.lifecycle import MIXED_QUARANTINE
from tillstream.streaming.order_streams import start_event_deduplication

RECORD_ARCHIVE = TableSpec(
    "record_archive",
    f"feed string, {schemas.TOPIC_RECORD}, deliveries bigint",
    dated_by="event_time",
    folders_by=("feed",),
)
REDELIVERIES = keyed_table(
    "redeliveries",
    "feed string, partition_no int, record_offset bigint, recounted bigint",
    ["feed", *POSITION_COLUMNS],
)
DISTINCT_ENTITIES = TableSpec(
    "distinct_entities", f"{schemas.ENTITY}, recovered boolean"
)
TYPED_ORDERS = TableSpec("typed_orders", schemas.ORDER)
TYPED_ALERTS = TableSpec(
    "typed_alerts",
    """
    partition_no int, record_offset bigint, event_time timestamp, record_key string,
    order_id string, customer_id string, reason string, severity string, alert_ts timestamp_ntz
    """,
)
CHANGE_LANDING = TableSpec(
    "change_landing",
    f"""
    {schemas.TEXT_RECORD}, record_type string, op string, changed_at timestamp, order_id string,
    customer_id string, quantity int, price decimal(24,6), status string
    """,
)


def topic_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the deduplicated raw records of both order topics and return their metadata.

    Payloads are not decoded, so malformed ones can also be replayed later. ``deliveries`` counts
    how often each record was delivered. The archive is partitioned by feed and date. A rerun
    appends only new records and upserts redelivery counts into a separate table.
    """
    workspace = Workspace(spark, work_dir)
    key_columns = list(REDELIVERIES.key)
    archive = workspace.table(RECORD_ARCHIVE)
    redeliveries = workspace.table(REDELIVERIES).create()
    topics = {
        feed: read_input(spark, data_dir, f"{feed}_topic") for feed in ("json", "avro")
    }
    records = union_with_label(topics, "feed")
    if archive.last_batch() >= 0:
        delivery_counts = records.groupBy(*key_columns).agg(
            F.count("*").alias("recounted")
        )
        changed_counts = delivery_counts.filter(F.col("recounted") > 1).subtract(
            redeliveries.read()
        )
        redeliveries.upsert(changed_counts, redeliveries.last_batch() + 1)
    archive.append_new(deduplicate_records(records), key_columns)
    archived = archive.read().join(redeliveries.read(), key_columns, "left")
    return archived.select(
        "feed",
        *POSITION_COLUMNS,
        "event_time",
        utc_date("event_time").alias("event_date"),
        key_text(),
        F.length("record_value").alias("value_length"),
        F.coalesce(F.array_size("headers"), F.lit(0)).alias("header_count"),
        F.greatest("deliveries", "recounted").alias("deliveries"),
    )


def json_order_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the JSON topic into a table of typed orders with their partitions and offsets.

    A payload must be a single strict JSON object with both IDs, an integer quantity and a price
    that fits without rounding. Missing optional fields get defaults; an explicit null sends the
    record to quarantine.
    """
    feed = feeds.json_feed(stream_topic(spark, data_dir, "json_topic"))
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        (orders,) = feeds.run_feed(streams, feed, [feeds.Branch(feeds.JSON_ORDERS)])
    return orders.read()


def json_ingest_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the JSON records that fail order validation.

    The reject reason is the first of 'null_value', 'malformed', 'missing_field' and 'bad_field'
    that applies. Raw payloads are preserved so that producers can inspect what they sent.
    """
    feed = read_json_feed(spark, data_dir)
    rejects = Workspace(spark, work_dir).store(
        feed.quarantine, filter_rejected(feed.decoded())
    )
    return rejects.select(
        *POSITION_COLUMNS, "event_time", key_text(), "reject_reason", value_hex()
    )


def avro_order_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode Avro records with mixed schema versions into a single entity table.

    Each record is decoded with the writer schema identified in its frame. Fields are resolved by
    name, so added or reordered fields are supported. All order versions and duplicates are kept.
    """
    workspace = Workspace(spark, work_dir)
    feed = read_avro_feed(spark, data_dir)
    with cached(feed.decoded()) as decoded:
        workspace.table(feed.quarantine).replace(filter_rejected(decoded))
        return workspace.store(feeds.AVRO_ENTITIES, feed.accepted(decoded))


def avro_ingest_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the Avro records that fail order validation.

    The reject reason is the first of 'null_value', 'bad_frame', 'unknown_schema', 'bad_body',
    'missing_field' and 'price_range' that applies. Raw payloads are preserved for replay.
    """
    feed = read_avro_feed(spark, data_dir)
    rejects = Workspace(spark, work_dir).store(
        feed.quarantine, filter_rejected(feed.decoded())
    )
    schema_id = frame_schema_id(F.col("record_value")).alias("schema_id")
    return rejects.select(
        *POSITION_COLUMNS, "event_time", schema_id, "reject_reason", value_hex()
    )


def avro_reject_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest without the latest schema, then replay quarantined records with the full registry.

    The replay reads only the quarantine table, not the topic. The result has one row per record,
    with a ``recovered`` flag. Records that still fail remain quarantined with an updated reason.
    """
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir)
    records = read_input(spark, data_dir, "avro_topic").distinct()
    _merge_entities(
        workspace, records, registry.before_latest_order_schema(), recovered=False
    )
    replay_quarantine(workspace, registry)
    entities = workspace.table(DISTINCT_ENTITIES).read()
    return entities.drop("event_time", "record_key", "channel", "note")


def replay_quarantine(workspace: Workspace, registry: SchemaRegistry) -> None:
    """Move quarantined Avro records that can be decoded with ``registry`` into the entity table."""
    records = workspace.table(feeds.AVRO_QUARANTINE).read().drop("reject_reason")
    _merge_entities(workspace, records, registry, recovered=True)


def entities_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Avro entities to the common order event schema used by all order jobs.

    The record key is set to the payload's order ID and the order timestamp to its creation time.
    Version numbers are dropped, so each version appears as a newly created order.
    """
    return to_order_events(read_entities(spark, data_dir))


def typed_json_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route the mixed topic by type header into order, alert and quarantine tables.

    The type comes from the last type header and is never inferred from the payload. Returns one row
    per record, with a ``record_type`` of 'order', 'alert', 'bad_payload' or 'unknown_type'.
    """
    workspace = Workspace(spark, work_dir)
    decoded = read_typed_records(spark, data_dir)
    with cached(clear_accepted_payloads(decoded)) as typed_records:
        orders = workspace.store(
            TYPED_ORDERS, select_records_of_type(typed_records, "order")
        )
        alerts = workspace.store(
            TYPED_ALERTS, select_records_of_type(typed_records, "alert")
        )
        rejects = workspace.store(MIXED_QUARANTINE, filter_rejected(typed_records))
    combined = rejects.withColumnRenamed("reject_reason", "record_type")
    for record_type, df in (("order", orders), ("alert", alerts)):
        df = df.withColumn("record_type", F.lit(record_type)).drop("record_key")
        combined = combined.unionByName(df, allowMissingColumns=True)
    payload_columns = [
        "order_id",
        "customer_id",
        "quantity",
        "price",
        "reason",
        "severity",
    ]
    return combined.select(
        *POSITION_COLUMNS, "event_time", "record_type", *payload_columns
    )


def cdc_feed_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the CDC feed into a landing table with both raw text and parsed columns.

    No records are dropped, so the landing table can be read in place of the topic. Tombstones and
    invalid records are flagged by ``record_type`` and have nulls in the parsed columns.
    """
    parsed = parse_change_feed(stream_topic(spark, data_dir, "change_topic"))
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        landing_table = streams.keep(CHANGE_LANDING, parsed)
    changes = landing_table.read().drop("topic", "event_time")
    return changes.select(*POSITION_COLUMNS, *changes.drop(*POSITION_COLUMNS).columns)


def stream_order_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once order feed into a table with one row per event.

    Rows are duplicates if they match on all columns except partition and offset. Redeliveries and
    producer retries are dropped, while follow-up events that reuse an order ID are kept.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        events = start_event_deduplication(
            streams, stream_input(spark, data_dir, "order_feed")
        )
    return events.read()


def _merge_entities(
    workspace: Workspace, records: DataFrame, registry: SchemaRegistry, recovered: bool
) -> None:
    """Decode records, append new entities and overwrite the quarantine table with the rejects."""
    feed = feeds.avro_feed(records, registry)
    with cached(feed.decoded()) as decoded:
        entities = feed.accepted(decoded).withColumn("recovered", F.lit(recovered))
        workspace.table(DISTINCT_ENTITIES).append_new(entities, POSITION_COLUMNS)
        workspace.table(feed.quarantine).replace(filter_rejected(decoded))
