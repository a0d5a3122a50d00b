"""Order lifecycle jobs for Avro entity versions and the order table's CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import changes, entities
from tillstream.operators.validation import filter_rejected
from tillstream.plans.common import read_entities
from tillstream.sources.inputs import read_input, stream_topic
from tillstream.sources.registry import read_registry
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming import lifecycle
from tillstream.streaming.feeds import avro_feed
from tillstream.streaming.group import StreamGroup

ORDER_HISTORY = TableSpec(
    "order_history",
    """
    order_id string, change_no bigint, customer_id string, quantity int, price decimal(24,6),
    status string, valid_from timestamp, valid_to timestamp, is_current boolean
    """,
)


def entity_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Avro orders with missing or conflicting versions.

    Records with the same version conflict only if they differ in customer, quantity, price or
    status. Orders with neither problem are excluded.
    """
    return entities.audit_versions(read_entities(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status transitions of Avro orders and their durations.

    A transition runs from one version to the next available one, timed by the sender's update
    timestamps. Returns one row per status pair, with the mean, exact median and maximum duration.
    """
    return entities.summarize_status_transitions(read_entities(spark, data_dir))


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the Avro orders that stay pending for more than an hour.

    Elapsed time is measured against the topic's latest record, so an order is reported even if it
    gets no further updates. The report is retracted if a late record shows it was resolved in time.
    """
    records = stream_topic(spark, data_dir, "avro_topic")
    feed = avro_feed(records, read_registry(spark, data_dir))
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        stalled_orders = lifecycle.start_stalled_order_detection(streams, feed)
    return stalled_orders.read()


def cdc_order_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 order history table with a validity interval for each state.

    Replayed changes are deduplicated. A delete closes the current interval without opening a new
    one, and a deleted order can be recreated later.
    """
    workspace = Workspace(spark, work_dir)
    with cached(
        changes.validate_changes(_read_parsed_changes(spark, data_dir))
    ) as validated:
        workspace.table(lifecycle.CHANGE_QUARANTINE).replace(filter_rejected(validated))
        history = changes.build_order_history(changes.usable_changes(validated))
    return workspace.store(ORDER_HISTORY, history)


def cdc_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of database orders per status, by count and amount.

    Returns one row per status and hour in which an order entered or left that status. A growing
    backlog indicates a bottleneck.
    """
    validated = changes.validate_changes(_read_parsed_changes(spark, data_dir))
    return changes.compute_status_backlog(
        changes.build_order_history(changes.usable_changes(validated))
    )


def cdc_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the CDC feed so that the affected orders can be snapshotted again.

    Returns one row per change that is inconsistent with the previous one, with the time range of
    the gap. An order whose first change is an update or a delete is missing its create event.
    """
    return changes.find_change_gaps(_read_parsed_changes(spark, data_dir))


def stream_cdc_order_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the database's order table by merging CDC inserts, updates and deletes.

    Changes are applied by change timestamp rather than arrival order, so replaying a stale change
    neither overwrites a newer one nor restores a deleted order.
    """
    records = stream_topic(spark, data_dir, "change_topic")
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        mirror = lifecycle.start_order_mirror(streams, records)
    return mirror.read()


def stream_cdc_net_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain net sales per customer, retracting cancelled, deleted and reassigned orders.

    Each active order is counted once, at its current price. Customers with no remaining active
    orders are removed from the table.
    """
    records = stream_topic(spark, data_dir, "change_topic")
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        net_sales = lifecycle.start_net_sales(streams, records)
    return net_sales.read()


def _read_parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.parse_change_feed(read_input(spark, data_dir, "change_topic"))
