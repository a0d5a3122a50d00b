"""Message brokers backed by a Kafka cluster or by tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.inputs import read_input, stream_topic
from tillstream.sources.tables import StoredTable


class Broker(Protocol):
    """A source and sink of topic records."""

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic's records."""

    def partition_count(self, spark: SparkSession, topic: str) -> int:
        """Return a lower bound on the topic's partition count."""

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Publish a batch of records to the topics in their ``topic`` column."""


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return records.select(
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("event_time"),
        F.col("headers").cast(
            "array<struct<header_key: string, header_value: binary>>"
        ),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. Kafka assigns partition, offset and timestamp."""
    return records.select(
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        "topic",
        F.col("headers").cast("array<struct<key: string, value: binary>>"),
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's ``spark-sql-kafka-0-10`` package at runtime.

    ``options`` are passed to Spark's source and sink. Spark does not expose a topic's partition
    count, so set ``partitions`` explicitly if any partition may be idle for a long time.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    data_format: str = "kafka"
    partitions: int = 1

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic's records from the earliest offset, unless overridden in ``options``."""
        defaults = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        reader = spark.readStream.format(self.data_format)
        return from_kafka_columns(
            reader.options(**defaults | self._client_options()).load()
        )

    def partition_count(self, spark: SparkSession, topic: str) -> int:
        """Return the configured partition count."""
        return self.partitions

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Publish records with at-least-once delivery: a replayed batch is sent again."""
        writer = to_kafka_columns(records).write.format(self.data_format).mode("append")
        writer.options(**self._client_options()).save()

    def _client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class FileBroker:
    """A file-backed broker for clusters that cannot connect to Kafka directly.

    ``tables`` maps each topic to its table in the data directory. Published records are written to
    ``outbox`` exactly once, for a connector to forward.
    """

    data_dir: str
    tables: Mapping[str, str]
    outbox: StoredTable

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic's records as its files arrive."""
        return stream_topic(spark, self.data_dir, self.tables[topic])

    def partition_count(self, spark: SparkSession, topic: str) -> int:
        """Count the distinct partitions seen in the topic's files so far."""
        records = read_input(spark, self.data_dir, self.tables[topic])
        return records.select("partition_no").distinct().count()

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append records to the outbox idempotently, skipping batches that were already written."""
        self.outbox.append(records, batch_id)
