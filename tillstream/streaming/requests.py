"""Publish order requests to their topic in batch or streaming mode."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstream import schemas
from tillstream.operators import publish
from tillstream.operators.groups import Transform
from tillstream.operators.intake import (
    check_avro_requests,
    check_json_requests,
    create_orders,
)
from tillstream.operators.validation import filter_rejected
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.scratch import cached
from tillstream.sources.tables import StoredTable, TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming.group import StreamGroup

JSON_TOPIC = TableSpec("orders_topic", schemas.TOPIC_RECORD)
AVRO_TOPIC = TableSpec("avro_orders_topic", schemas.TOPIC_RECORD)
REJECTED_JSON_REQUESTS = TableSpec(
    "refused_json_requests", schemas.quarantine_schema(schemas.JSON_REQUEST)
)
REJECTED_AVRO_REQUESTS = TableSpec(
    "refused_avro_requests", schemas.quarantine_schema(schemas.AVRO_REQUEST)
)


@dataclass(frozen=True)
class RequestPipeline:
    """The validation step, encoder and output tables for a feed's requests."""

    feed: str
    check: Transform
    encode: Transform
    topic: TableSpec
    refused: TableSpec

    def records(self, validated: DataFrame) -> DataFrame:
        """Create an order for each valid request and encode it as a topic record."""
        return self.encode(create_orders(validated, self.feed))


def json_request_pipeline() -> RequestPipeline:
    """Build the pipeline that converts JSON request bodies to JSON orders with a type header."""
    return RequestPipeline(
        "json",
        check_json_requests,
        publish.json_order_records,
        JSON_TOPIC,
        REJECTED_JSON_REQUESTS,
    )


def avro_request_pipeline(registry: SchemaRegistry) -> RequestPipeline:
    """Build the pipeline from request parameters to framed Avro orders in the latest registered schema."""
    encode = partial(publish.avro_order_records, schema=registry.latest_order_schema())
    return RequestPipeline(
        "avro", check_avro_requests, encode, AVRO_TOPIC, REJECTED_AVRO_REQUESTS
    )


def publish_new_requests(
    workspace: Workspace, pipeline: RequestPipeline, requests: DataFrame
) -> StoredTable:
    """Publish or quarantine requests not processed by an earlier run, and return the topic."""
    topic = workspace.table(pipeline.topic)
    with cached(pipeline.check(requests)) as validated:
        workspace.table(pipeline.refused).append_new(
            filter_rejected(validated), ["request_id"]
        )
        topic.append_new(pipeline.records(validated), schemas.POSITION_COLUMNS)
    return topic


def start_request_publisher(
    streams: StreamGroup, pipeline: RequestPipeline, requests: DataFrame
) -> StoredTable:
    """Publish or quarantine each request in a stream exactly once, and return the topic."""
    topic, quarantine = streams.tables(
        pipeline.topic.name, pipeline.topic, pipeline.refused
    )

    def publish_batch(validated: DataFrame, batch_id: int) -> None:
        with cached(validated):
            quarantine.append(filter_rejected(validated), batch_id)
            topic.append(pipeline.records(validated), batch_id)

    streams.start(pipeline.topic.name, pipeline.check(requests), publish_batch)
    return topic
