"""End-to-end tests for the service: continuous runs, the CLI and broker integration."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import to_sorted_rows
from tests.support.data import START, create_df, make_order_json
from tests.support.wire import BASE_VERSION, encode_avro_order
from tillstream import cli
from tillstream.plans.service.jobs import live_broker_run
from tillstream.sources.brokers import KafkaBroker, from_kafka_columns
from tillstream.sources.registry import SchemaRegistry, SchemaVersion
from tillstream.sources.workspace import Workspace
from tillstream.streaming.application import (
    start_on_broker,
)
from tillstream.streaming.branches import JSON_COUNTS
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.retention import WINDOW_STORES

REGISTRY = SchemaRegistry([SchemaVersion(**BASE_VERSION)])
KAFKA_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    headers array<struct<key: string, value: binary>>
"""


def test_routed_records_are_published_in_kafka_format(spark, tmp_path):
    """Simulate the broker with Parquet directories that use the Kafka schema."""
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "outbox")
    metadata = {"key": "k", "partition": 0, "offset": 0, "timestamp": START}
    payloads = {
        "orders": make_order_json(price=6000),
        "orders-avro": encode_avro_order(cents=900_000),
    }
    rows = [
        metadata | {"topic": topic, "value": value} for topic, value in payloads.items()
    ]
    create_df(spark, rows, KAFKA_SCHEMA).write.parquet(input_dir)

    class FakeKafkaBroker(KafkaBroker):
        def subscribe(self, spark, topic):
            stream_df = spark.readStream.schema(KAFKA_SCHEMA).parquet(input_dir)
            return from_kafka_columns(stream_df.filter(F.col("topic") == topic))

    with StreamGroup(Workspace(spark)) as streams:
        start_on_broker(
            streams,
            FakeKafkaBroker("unused", {"path": output_dir}, "parquet"),
            REGISTRY,
        )
    published_df = spark.read.parquet(output_dir)
    assert published_df.columns == ["key", "value", "topic", "headers"]
    assert to_sorted_rows(published_df.select("topic", "key")) == [
        ("fraud-alerts", b"k"),
        ("high-value-orders", b"k"),
    ]
    sales_table = streams.workspace.table(WINDOW_STORES["avro"]["sales"].table)
    assert sales_table.read().first().total_sales == 9000


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli
