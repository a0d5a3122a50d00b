"""The end-to-end order service: connects both feeds to all routes, window tables and listeners."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame

from tillstream.functions.clock import timestamp_literal, shift_timestamp
from tillstream.functions.rules import DEFAULT_RULES, Rules
from tillstream.operators.fraud import filter_uncleared_orders, with_clearance
from tillstream.operators.periods import COMPARISON_PERIOD, compare_at
from tillstream.operators.publish import DEFAULT_TOPICS, Topics
from tillstream.operators.windows import WINDOW_LIFETIME
from tillstream.schemas import TOPIC_RECORD
from tillstream.sources.brokers import Broker, FileBroker
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import StoredTable, TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming import branches, feeds
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.retention import (
    WINDOW_STORES,
    Retention,
    start_bounded_windows,
)

# The tables that serve the running service's statistics requests, keyed by feed.
COUNT_TABLES = {feed: stores["totals"].table for feed, stores in WINDOW_STORES.items()}
OUTBOX = TableSpec("outbox", TOPIC_RECORD, folders_by=("topic",))


def start_application(
    streams: StreamGroup,
    json_records: DataFrame,
    avro_records: DataFrame,
    registry: SchemaRegistry,
    rules: Rules = DEFAULT_RULES,
    retention: Retention | None = None,
    topics: Topics = DEFAULT_TOPICS,
) -> StoredTable:
    """Start all branches and return the JSON order staging table for additional consumers.

    Each topic is read and decoded once. Every route, listener and window table consumes the decoded
    rows with its own checkpoint and reads only the columns it needs. The routes and the SMS outbox
    also skip files of orders that match no rule. The feeds are independent: Avro orders are never
    routed and raise no alerts. Without ``retention``, windows accept arbitrarily late orders and
    are retained indefinitely.
    """
    input_feeds = [
        _prefilter_feed(feeds.json_feed(json_records), rules),
        feeds.avro_feed(avro_records, registry),
    ]
    if streams.keeps_running:
        # Landed files may be out of offset order, so stage the full backlog before consumers start.
        with StreamGroup(streams.workspace) as backlog_streams:
            for feed in input_feeds:
                feeds.start_staging_query(backlog_streams, feed)
    orders, entities = (
        feeds.start_staging_query(streams, feed) for feed in input_feeds
    )
    streams.catch_up()

    order_branches = [
        feeds.Branch(feeds.JSON_ORDERS),
        branches.customer_statistics(),
        _skip_cleared_orders(branches.sms_outbox(rules), rules),
        *_build_routes(rules, topics),
    ]
    entity_branches = [branches.first_version_orders()]
    if retention is None:
        order_branches += [branches.json_counts(), branches.json_sales()]
        entity_branches += [branches.avro_counts(), branches.avro_sales()]
    else:
        start_bounded_windows(streams, "json", orders, retention)
        start_bounded_windows(streams, "avro", entities, retention)
    feeds.start_branch_queries(streams, orders, order_branches)
    feeds.start_branch_queries(streams, entities, entity_branches)
    return orders


def start_on_broker(
    streams: StreamGroup,
    broker: Broker,
    registry: SchemaRegistry,
    rules: Rules = DEFAULT_RULES,
    lifetime: timedelta = WINDOW_LIFETIME,
    topics: Topics = DEFAULT_TOPICS,
) -> None:
    """Start the application on a broker with bounded windows and publish routed records to it."""
    spark = streams.workspace.spark
    topic_names = {"json": topics.orders, "avro": topics.avro_orders}
    partitions = {
        feed: broker.partition_count(spark, name) for feed, name in topic_names.items()
    }
    inputs = (broker.subscribe(spark, name) for name in topic_names.values())
    retention = Retention(partitions, lifetime)
    staging_table = start_application(
        streams, *inputs, registry, rules, retention, topics
    )
    orders = streams.read_hand_off(staging_table, "send_routes")
    high_value, alerts = (
        route.derive(orders) for route in _build_routes(rules, topics)
    )
    streams.start("send_routes", high_value.union(alerts), broker.publish)


def create_file_broker(
    workspace: Workspace, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> Broker:
    """Create a broker that reads order topics from ``data_dir`` and publishes to `OUTBOX`."""
    tables = {topics.orders: "json_topic", topics.avro_orders: "avro_topic"}
    return FileBroker(data_dir, tables, workspace.table(OUTBOX).create())


def compare_stored_counts(
    counts: StoredTable, as_of: Column | None = None
) -> DataFrame:
    """Compare period counts at ``as_of`` (default: now). A stream may be writing the table."""
    end = timestamp_literal(datetime.now(UTC)) if as_of is None else as_of
    return compare_at(
        counts.read(since=shift_timestamp(end, -2 * COMPARISON_PERIOD), until=end), end
    )


def _build_routes(rules: Rules, topics: Topics) -> list[feeds.Branch]:
    return [
        _skip_cleared_orders(
            branches.high_value_route(rules, topics.high_value), rules
        ),
        _skip_cleared_orders(branches.fraud_route(rules, topics.alerts), rules),
    ]


def _prefilter_feed(feed: feeds.Feed, rules: Rules) -> feeds.Feed:
    """Mark the feed's orders that match no rule as cleared, for `_skip_cleared_orders`."""
    return replace(
        feed,
        accepted=lambda decoded: with_clearance(feed.accepted(decoded), rules),
        typed=replace(feed.typed, schema=f"{feed.typed.schema}, cleared_by string"),
    )


def _skip_cleared_orders(branch: feeds.Branch, rules: Rules) -> feeds.Branch:
    return replace(
        branch,
        derive=lambda orders: branch.derive(filter_uncleared_orders(orders, rules)),
    )
