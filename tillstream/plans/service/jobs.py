"""Streaming order service jobs. Each processes all available input, stops, and returns its output.

Unless a job states otherwise, its window tables accept arbitrarily late orders and never expire.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, MILLISECOND, floor_time, timestamp_literal
from tillstream.functions.records import key_text
from tillstream.operators.audits import union_with_label
from tillstream.operators.json_ingest import (
    decode_json_orders,
    get_valid_json_alerts,
    get_valid_json_orders,
)
from tillstream.schemas import LARGE_SALES_TYPE, POSITION_COLUMNS, SALES_TYPE
from tillstream.sources.brokers import Broker
from tillstream.sources.inputs import stream_input, stream_topic
from tillstream.sources.registry import SchemaRegistry, read_registry
from tillstream.sources.scratch import stage_to_parquet
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming import branches, feeds
from tillstream.streaming.application import (
    COUNT_TABLES,
    compare_stored_counts,
    create_file_broker,
    start_application,
    start_on_broker,
)
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.requests import (
    avro_request_pipeline,
    json_request_pipeline,
    start_request_publisher,
)
from tillstream.streaming.retention import LATE_RECORDS, WINDOW_STORES

# The application's output tables, keyed by the standalone job that produces each one.
APPLICATION_OUTPUTS = {
    "json_order_ingest": feeds.JSON_ORDERS,
    "json_ingest_rejects": feeds.JSON_QUARANTINE,
    "stream_high_value_route": branches.HIGH_VALUE_ORDERS,
    "stream_fraud_route": branches.FRAUD_ALERTS,
    "stream_order_counts_10s": branches.JSON_COUNTS,
    "stream_customer_sales_hourly": branches.JSON_SALES,
    "stream_customer_statistics": branches.CUSTOMER_STATISTICS,
    "stream_high_value_notifications": branches.SMS_OUTBOX,
    "stream_avro_order_listener": branches.FIRST_VERSION_ORDERS,
    "avro_ingest_rejects": feeds.AVRO_QUARANTINE,
    "stream_avro_order_counts_10s": branches.AVRO_COUNTS,
    "stream_avro_customer_sales_hourly": branches.AVRO_SALES,
}


def stream_high_value_route(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route JSON orders priced at 1000 or more to a dedicated topic, preserving the record key.

    Quantity is ignored. Orders are written with defaults applied and unknown fields dropped.
    Returns the decoded records of the output topic.
    """
    records = _run_json_branch(spark, data_dir, work_dir, branches.high_value_route())
    return decode_json_orders(records).select(key_text(), "event_time", "order.*")


def stream_fraud_route(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an alert with a reason and a severity for each JSON order that a fraud rule flags.

    Each alert keeps its order's key and is timestamped when raised. Duplicate orders produce
    duplicate alerts. Returns the decoded records of the alert topic.
    """
    records = _run_json_branch(spark, data_dir, work_dir, branches.fraud_route())
    return get_valid_json_alerts(records).drop(*POSITION_COLUMNS, "event_time")


def stream_order_counts_10s(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a queryable table of JSON order counts per record key and ten-second window.

    Records with a null key are excluded. Windows can be queried while they are still open.
    """
    return _run_json_branch(spark, data_dir, work_dir, branches.json_counts())


def stream_customer_sales_hourly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a queryable table of hourly sales per customer from the JSON topic.

    Includes every valid record regardless of key or status. Open windows can be queried any time.
    """
    return _run_json_branch(spark, data_dir, work_dir, branches.json_sales())


def stream_customer_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's running sales total and order count from the JSON topic.

    These all-time totals equal the sum of the customer's rows in the hourly sales table.
    """
    return _run_json_branch(spark, data_dir, work_dir, branches.customer_statistics())


def stream_high_value_notifications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an SMS request to an outbox for each high-value JSON order.

    Nothing is sent here. Each row identifies its source record so that the sender can deduplicate.
    """
    return _run_json_branch(spark, data_dir, work_dir, branches.sms_outbox())


def stream_avro_order_counts_10s(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a queryable table of Avro record counts per order id and ten-second window.

    Records are rekeyed from their payload, so those with a null key are included. Every version of
    an order is counted.
    """
    return _run_avro_branch(spark, data_dir, work_dir, branches.avro_counts())


def stream_avro_customer_sales_hourly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a queryable table of hourly sales per customer from the Avro topic.

    Every version of an order is counted. Use `combined_feed_sales` to count each order once.
    """
    return _run_avro_branch(spark, data_dir, work_dir, branches.avro_sales())


def stream_avro_order_listener(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every Avro record in the v1 order schema, with its partition and offset.

    This applies regardless of writer schema, so v1 consumers can read the table as producers
    upgrade.
    """
    return _run_avro_branch(spark, data_dir, work_dir, branches.first_version_orders())


def entity_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each Avro order's current state, keeping the first write of its highest version.

    The version is an optimistic lock, so a lower version never overwrites a higher one, regardless
    of arrival order. Version gaps do not block updates, and cancelled orders are retained.
    """
    return _run_avro_branch(spark, data_dir, work_dir, branches.latest_entities())


def stream_order_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fan out both feeds to all service outputs and summarize each output.

    Returns one row per output, labeled with its standalone job name, with the row count, order
    count and total amount. For each topic, accepted and quarantined rows add up to the input.
    """
    workspace = Workspace(spark, work_dir)
    topics = [
        stream_topic(spark, data_dir, name) for name in ("json_topic", "avro_topic")
    ]
    with StreamGroup(workspace) as streams:
        start_application(streams, *topics, read_registry(spark, data_dir))
    outputs = {
        name: workspace.table(spec).read() for name, spec in APPLICATION_OUTPUTS.items()
    }
    outputs["stream_high_value_route"] = get_valid_json_orders(
        outputs["stream_high_value_route"]
    )
    return union_with_label(
        {name: _summarize_output(df) for name, df in outputs.items()}, "output_name"
    )


def stream_request_service(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream JSON and Avro requests through their pipelines and topics into the service's tables.

    The service consumes the topics that the request pipelines publish to, so each accepted request
    is counted once in its feed's windows. Returns the hourly sales, and the ten-second counts
    summed across all keys.
    """
    workspace = Workspace(spark, work_dir)
    registry = read_registry(spark, data_dir).for_publishing(workspace)
    with StreamGroup(workspace) as streams:
        topics = [
            start_request_publisher(
                streams,
                pipeline,
                stream_topic(spark, data_dir, f"{pipeline.feed}_requests"),
            )
            for pipeline in (json_request_pipeline(), avro_request_pipeline(registry))
        ]
        streams.catch_up()
        start_application(streams, *(topic.read_stream() for topic in topics), registry)

    def read_window_tables(counts_spec: TableSpec, sales_spec: TableSpec) -> DataFrame:
        by_window = (
            workspace.table(counts_spec).read().groupBy(F.lit(None), "window_start")
        )
        totals = by_window.agg(F.sum("order_count").alias("order_count"))
        return _union_window_tables(
            totals, workspace.table(sales_spec).read(), "customer_id"
        )

    by_feed = {
        "json": read_window_tables(branches.JSON_COUNTS, branches.JSON_SALES),
        "avro": read_window_tables(branches.AVRO_COUNTS, branches.AVRO_SALES),
    }
    return union_with_label(by_feed, "feed")


def stream_service_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the service with one-day window retention and return the retained windows.

    An order that is a day behind its partition's stream time goes to a late-records table. A window
    expires once every partition is a day past its start, and is never recreated.
    """
    workspace = Workspace(spark, work_dir)
    with StreamGroup(workspace) as streams:
        start_on_broker(
            streams,
            create_file_broker(workspace, data_dir),
            read_registry(spark, data_dir),
        )

    def read_window_tables(feed: str) -> DataFrame:
        specs = (WINDOW_STORES[feed][store].table for store in ("counts", "sales"))
        return _union_window_tables(
            *(workspace.table(spec).read() for spec in specs), "window_key"
        )

    return union_with_label(
        {feed: read_window_tables(feed) for feed in WINDOW_STORES}, "feed"
    )


def live_broker_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    broker: Broker | None = None,
    registry: SchemaRegistry | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the service continuously until it has caught up, and compare each feed's counts live.

    Subscribes to both order topics, publishes routed records and expires windows after a day. The
    comparison runs while the queries are still active, as of now by default. Each feed's row also
    includes its retained and late order counts. Without a ``broker``, topics are read from files in
    the data directory. ``tillstream follow`` runs the service indefinitely.
    """
    workspace = Workspace(spark, work_dir)
    streams = StreamGroup(workspace, trigger_every=100 * MILLISECOND)

    def compare_feed_counts(feed: str) -> DataFrame:
        counts = workspace.table(COUNT_TABLES[feed])
        late = workspace.table(LATE_RECORDS[feed])
        retained_count = counts.read().agg(F.coalesce(F.sum("order_count"), F.lit(0)))
        late_count = late.read().agg(F.count_if("late_for_counts"))
        comparison = compare_stored_counts(counts, as_of and timestamp_literal(as_of))
        return comparison.withColumns(
            {"held_count": retained_count.scalar(), "late_count": late_count.scalar()}
        )

    try:
        active_broker = broker or create_file_broker(workspace, data_dir)
        start_on_broker(
            streams, active_broker, registry or read_registry(spark, data_dir)
        )
        streams.drain()
        return stage_to_parquet(
            union_with_label(
                {feed: compare_feed_counts(feed) for feed in COUNT_TABLES}, "feed"
            )
        )
    finally:
        streams.stop()


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stop the JSON routing and window queries midway, restart them, and return hourly totals.

    This is a recovery check: the totals must match those of an uninterrupted run. The queries stop
    after the topic's first unread file, when only two of the four outputs have processed it.
    """
    workspace = Workspace(spark, work_dir)
    outputs = [
        branches.json_sales(),
        branches.json_counts(),
        branches.high_value_route(),
        branches.fraud_route(),
    ]

    def run_branches(
        streams: StreamGroup, records: DataFrame, active_branches: list[feeds.Branch]
    ) -> None:
        with streams:
            orders = feeds.start_staging_query(streams, feeds.json_feed(records))
            streams.catch_up()
            feeds.start_branch_queries(streams, orders, active_branches)

    rate_limited_stream = stream_input(
        spark, data_dir, "json_topic", maxFilesPerTrigger="1"
    )
    run_branches(
        StreamGroup(workspace, max_batches=1), rate_limited_stream, outputs[::2]
    )
    run_branches(
        StreamGroup(workspace), stream_topic(spark, data_dir, "json_topic"), outputs
    )
    return _aggregate_hourly_totals(
        *(workspace.table(branch.table).read() for branch in outputs)
    )


def _run_json_branch(
    spark: SparkSession, data_dir: str, work_dir: str | None, branch: feeds.Branch
) -> DataFrame:
    feed = feeds.json_feed(stream_topic(spark, data_dir, "json_topic"))
    return _run_branch(Workspace(spark, work_dir), feed, branch)


def _run_avro_branch(
    spark: SparkSession, data_dir: str, work_dir: str | None, branch: feeds.Branch
) -> DataFrame:
    records = stream_topic(spark, data_dir, "avro_topic")
    feed = feeds.avro_feed(records, read_registry(spark, data_dir))
    return _run_branch(Workspace(spark, work_dir), feed, branch)


def _run_branch(
    workspace: Workspace, feed: feeds.Feed, branch: feeds.Branch
) -> DataFrame:
    with StreamGroup(workspace) as streams:
        (table,) = feeds.run_feed(streams, feed, [branch])
    return table.read()


def _union_window_tables(
    counts: DataFrame, sales: DataFrame, key_name: str
) -> DataFrame:
    """Union count and sales tables under a common schema. Each must have its key column first."""

    def align_schema(df: DataFrame, total_sales: Column) -> DataFrame:
        key = df[0].cast("string").alias(key_name)
        return df.select(
            key, "window_start", "order_count", total_sales.alias("total_sales")
        )

    stores = {
        "counts": align_schema(counts, F.lit(None).cast(SALES_TYPE)),
        "sales": align_schema(sales, F.col("total_sales")),
    }
    return union_with_label(stores, "store_name")


def _summarize_output(df: DataFrame) -> DataFrame:
    """Return an output's row count, order count and total amount (null if it has no such column)."""
    order_count = F.col("order_count") if "order_count" in df.columns else F.lit(1)
    amount_columns = {"price", "total_sales"}.intersection(df.columns)
    total_amount = (
        F.coalesce(F.sum(*amount_columns), F.lit(0)) if amount_columns else F.lit(None)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(order_count), F.lit(0)).alias("order_count"),
        total_amount.cast(LARGE_SALES_TYPE).alias("total_amount"),
    )


def _aggregate_hourly_totals(
    sales: DataFrame, counts: DataFrame, high_value: DataFrame, alerts: DataFrame
) -> DataFrame:
    one = F.lit(1)
    record_time = F.col("event_time").alias("window_start")
    metric_dfs = [
        sales.select(
            "window_start", "order_count", "total_sales", one.alias("customer_count")
        ),
        counts.select("window_start", F.col("order_count").alias("keyed_count")),
        high_value.select(record_time, one.alias("high_value_count")),
        alerts.select(record_time, one.alias("alert_count")),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined.columns[1:]
    )
    return combined.groupBy(floor_time("window_start", HOUR).alias("window_start")).agg(
        *sums
    )
