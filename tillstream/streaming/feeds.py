"""The JSON and Avro order feeds: record validation and the outputs for valid and rejected records.

A single query reads and decodes each topic, writing the quarantine table and all stateless outputs.
Aggregations run as separate queries that consume a staging table of typed rows written by that
query. The staging table retains a batch only until all its consumers have read it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.operators.avro_ingest import accepted_entities, decode_avro_entities
from tillstream.operators.groups import Transform
from tillstream.operators.json_ingest import accepted_orders, decode_json_orders
from tillstream.operators.validation import filter_rejected, clear_accepted_payloads
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.scratch import cached
from tillstream.sources.tables import StoredTable, TableSpec
from tillstream.streaming.group import StreamGroup

QUARANTINED_RECORD = schemas.quarantine_schema(schemas.TOPIC_RECORD)

JSON_ORDERS = TableSpec("json_orders", schemas.ORDER)
JSON_QUARANTINE = TableSpec("json_quarantine", QUARANTINED_RECORD)
AVRO_ENTITIES = TableSpec("avro_entities", schemas.ENTITY)
AVRO_QUARANTINE = TableSpec("avro_quarantine", QUARANTINED_RECORD)


@dataclass(frozen=True)
class Feed:
    """Topic records, their decoding transforms, and the tables for valid and rejected rows."""

    records: DataFrame
    decode: Transform
    accepted: Transform
    typed: TableSpec
    quarantine: TableSpec

    def decoded(self) -> DataFrame:
        """Return all records, each with its decoded payload or a ``reject_reason``."""
        return self.decode(self.records)


@dataclass(frozen=True)
class Branch:
    """An output table and the transform that derives it from a feed's typed rows.

    A stateful branch lists its input columns in ``aggregates``.
    """

    table: TableSpec
    derive: Transform = lambda df: df
    aggregates: tuple[str, ...] = ()


def json_feed(records: DataFrame) -> Feed:
    """Build the feed for a topic of JSON orders."""

    def decode(batch_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(decode_json_orders(batch_df))

    return Feed(records, decode, accepted_orders, JSON_ORDERS, JSON_QUARANTINE)


def avro_feed(records: DataFrame, registry: SchemaRegistry) -> Feed:
    """Build the feed for a topic of Avro order entities. Streams reload schemas on every batch."""

    def decode(batch_df: DataFrame) -> DataFrame:
        batch_registry = registry.reloaded() if records.isStreaming else registry
        return clear_accepted_payloads(
            decode_avro_entities(batch_df, batch_registry).drop("wire")
        )

    return Feed(records, decode, accepted_entities, AVRO_ENTITIES, AVRO_QUARANTINE)


def run_feed(
    streams: StreamGroup, feed: Feed, branches: Sequence[Branch]
) -> list[StoredTable]:
    """Stream a feed into its quarantine and branch tables, and return the branch tables."""
    stateless = [branch for branch in branches if not branch.aggregates]
    stateful = [branch for branch in branches if branch.aggregates]
    if stateful:
        columns = {name for branch in stateful for name in branch.aggregates}
        fields = [
            field
            for field in StructType.fromDDL(feed.typed.schema)
            if field.name in columns
        ]
        staging = Branch(
            TableSpec(f"{stateful[0].table.name}_input", StructType(fields).toDDL())
        )
        source, *_ = ingest(streams, feed, [staging, *stateless])
        streams.catch_up()
        start_branch_queries(streams, source, stateful)
    else:
        ingest(streams, feed, stateless)
    return [streams.workspace.table(branch.table) for branch in branches]


def ingest(
    streams: StreamGroup, feed: Feed, branches: Sequence[Branch]
) -> list[StoredTable]:
    """Start the query that decodes a feed into its quarantine and the given stateless branches."""
    specs = [feed.quarantine, *(branch.table for branch in branches)]
    query_name = "-".join(spec.name for spec in specs)
    quarantine, *outputs = streams.tables(query_name, *specs)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.decode(batch_df)) as decoded:
            quarantine.append(filter_rejected(decoded), batch_id)
            for branch, table in zip(branches, outputs):
                table.append(branch.derive(feed.accepted(decoded)), batch_id)

    streams.start(query_name, feed.records, append_batch)
    return outputs


def start_staging_query(streams: StreamGroup, feed: Feed) -> StoredTable:
    """Start decoding a feed into its quarantine and a staging table for `start_branch_queries`."""
    spec = TableSpec(f"{feed.typed.name}_hand_off", feed.typed.schema)
    return ingest(streams, feed, [Branch(spec)])[0]


def start_branch_queries(
    streams: StreamGroup, source: StoredTable, branches: Sequence[Branch]
) -> None:
    """Start one query per branch on a staging table, each with its own checkpoint and state.

    All consumers of a staging table must run in the same group, which drops batches they have read.
    """
    for branch in branches:
        streams.keep(
            branch.table,
            branch.derive(streams.read_hand_off(source, branch.table.name)),
        )
