"""Request intake and publishing jobs. Jobs that write output return it as read from storage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.avro_decode import frame_schema_id
from tillstream.functions.clock import SECOND
from tillstream.functions.records import key_text, last_header, value_hex
from tillstream.operators import intake, publish
from tillstream.operators.audits import union_with_label
from tillstream.operators.avro_ingest import get_valid_avro_entities
from tillstream.operators.json_ingest import (
    TYPE_HEADER,
    decode_json_orders,
    get_valid_json_alerts,
)
from tillstream.operators.validation import accepted, filter_rejected
from tillstream.schemas import POSITION_COLUMNS, quarantine_schema
from tillstream.sources.inputs import read_input, stream_topic
from tillstream.sources.registry import read_registry
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming import branches, feeds
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.requests import (
    AVRO_TOPIC,
    JSON_TOPIC,
    REJECTED_AVRO_REQUESTS,
    REJECTED_JSON_REQUESTS,
    avro_request_pipeline,
    json_request_pipeline,
    start_request_publisher,
    publish_new_requests,
)

MIGRATED_TOPIC = TableSpec(
    "migrated_topic", f"{schemas.TOPIC_RECORD}, old_schema_id bigint"
)
UNPUBLISHED_ORDERS = TableSpec("unpublished_orders", quarantine_schema(schemas.ORDER))


def json_order_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a JSON order for each valid request and quarantine the rest with a reject reason.

    Requests with identical bodies create separate orders. A rerun publishes only new requests and
    order IDs are stable, so consumers do not receive the same purchase twice.
    """
    requests = read_input(spark, data_dir, "json_requests")
    topic = publish_new_requests(
        Workspace(spark, work_dir), json_request_pipeline(), requests
    )
    return decode_json_orders(topic.read()).select(
        F.col("record_offset").alias("request_id"),
        key_text(),
        "order.*",
        last_header(TYPE_HEADER).alias("type_id"),
    )


def avro_order_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish an Avro order for each valid request using the latest schema.

    Missing or empty parameters get defaults, and prices are never rounded. Each new entity is
    pending, at version 1, with the request's receipt time as its creation time. A rerun publishes
    only new requests.
    """
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir).for_publishing(workspace)
    requests = read_input(spark, data_dir, "avro_requests")
    topic = publish_new_requests(workspace, avro_request_pipeline(registry), requests)
    published = get_valid_avro_entities(topic.read(), registry)
    projected = published.drop("partition_no", "event_time", "channel", "note")
    return projected.withColumnRenamed("record_offset", "request_id")


def refused_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected requests from both feeds with their reject reasons.

    A batch job sends no response to callers, so rejected purchases are reported here. Each request
    gets the first reason that applies.
    """
    workspace = Workspace(spark, work_dir)
    feed_configs = {
        "json": (REJECTED_JSON_REQUESTS, intake.check_json_requests),
        "avro": (REJECTED_AVRO_REQUESTS, intake.check_avro_requests),
    }
    rejects_by_feed = {}
    for feed, (spec, validate) in feed_configs.items():
        validated = validate(read_input(spark, data_dir, f"{feed}_requests"))
        rejects = workspace.store(spec, filter_rejected(validated))
        rejects_by_feed[feed] = rejects.select(
            "request_id", "received_at", "reject_reason"
        )
    return union_with_label(rejects_by_feed, "feed")


def double_submits(
    spark: SparkSession, data_dir: str, within: timedelta = 10 * SECOND
) -> DataFrame:
    """Find requests that duplicate an earlier request within the given interval.

    Intake creates an order for each of them. Returns one row per duplicate, with the preceding
    request, so that support can cancel one of the two orders.
    """
    duplicates_by_feed = {
        feed: intake.find_duplicate_requests(
            read_input(spark, data_dir, f"{feed}_requests"), within
        )
        for feed in ("json", "avro")
    }
    return union_with_label(duplicates_by_feed, "feed")


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream JSON requests through intake, the topic and both routes, and report each outcome.

    This runs the service end to end: the routes consume the same topic that intake writes. Returns
    one row per request with 'published' or its reject reason, whether it was routed, and its alert
    severity.
    """
    workspace = Workspace(spark, work_dir)
    routes = [branches.high_value_route(), branches.fraud_route()]
    with StreamGroup(workspace) as streams:
        requests = stream_topic(spark, data_dir, "json_requests")
        topic = start_request_publisher(streams, json_request_pipeline(), requests)
        streams.catch_up()
        high_value, alerts = feeds.ingest(
            streams, feeds.json_feed(topic.read_stream()), routes
        )
    rejects = workspace.table(REJECTED_JSON_REQUESTS).read()
    return intake.build_request_outcomes(
        rejects, topic.read(), high_value.read(), get_valid_json_alerts(alerts.read())
    )


def json_order_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish typed orders in bulk as JSON records, keyed by order ID and with a type header.

    This backfills a topic from historical data. Every input row produces a record, including
    duplicates. A rerun appends only the rows missing from the topic.
    """
    topic = Workspace(spark, work_dir).table(JSON_TOPIC)
    orders = read_input(spark, data_dir, "order_feed")
    topic.append_missing(publish.json_order_records(orders), POSITION_COLUMNS)
    return topic.read().select(
        *POSITION_COLUMNS,
        key_text(),
        F.col("record_value").cast("string"),
        last_header(TYPE_HEADER).alias("type_id"),
    )


def avro_order_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish typed orders in bulk as framed Avro, quarantining those whose price does not fit.

    Payloads use standard Avro encoding with the latest schema and are returned as hex. Every order
    becomes a pending entity at version 1. A rerun appends only missing records.
    """
    workspace = Workspace(spark, work_dir)
    topic = workspace.table(AVRO_TOPIC)
    schema = (
        read_registry(spark, data_dir).for_publishing(workspace).latest_order_schema()
    )
    validated = publish.validate_avro_prices(read_input(spark, data_dir, "order_feed"))
    workspace.table(UNPUBLISHED_ORDERS).append_missing(
        filter_rejected(validated), POSITION_COLUMNS
    )
    topic.append_missing(
        publish.avro_order_records(accepted(validated), schema), POSITION_COLUMNS
    )
    schema_id = frame_schema_id(F.col("record_value")).alias("schema_id")
    return topic.read().select(*POSITION_COLUMNS, key_text(), schema_id, value_hex())


def avro_schema_migration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Re-encode the Avro topic with the latest schema so that older versions can be retired.

    Keys, timestamps, headers and field values are preserved, and missing fields get their defaults.
    Undecodable records are quarantined unchanged. The migration is idempotent at the byte level.
    """
    workspace = Workspace(spark, work_dir)
    records = read_input(spark, data_dir, "avro_topic")
    registry = read_registry(spark, data_dir).for_publishing(workspace)
    with cached(publish.migrate_to_latest_schema(records, registry)) as validated:
        workspace.table(feeds.AVRO_QUARANTINE).replace(filter_rejected(validated))
        migrated = workspace.store(MIGRATED_TOPIC, accepted(validated))
    new_schema_id = frame_schema_id(F.col("record_value")).alias("new_schema_id")
    return migrated.select(
        *POSITION_COLUMNS, key_text(), "old_schema_id", new_schema_id, value_hex()
    )
