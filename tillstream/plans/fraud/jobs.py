"""Fraud jobs: alert backfills, cross-order pattern detection and rule evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import fraud, reviews, rings
from tillstream.plans.common import read_entities, read_orders, read_typed_records
from tillstream.sources.inputs import read_input, stream_input, stream_topic
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.lifecycle import start_enriched_alerts
from tillstream.streaming.order_streams import start_rapid_order_alerts

ALERT_HISTORY = TableSpec(
    "alert_history",
    """
    partition_no int, record_offset bigint, event_time timestamp, order_id string,
    customer_id string, quantity int, price decimal(24,6),
    by_price boolean, by_quantity boolean, by_total boolean, reason string, severity string
    """,
    dated_by="event_time",
)


def fraud_alert_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill alerts for the full order history, recording every rule that fired.

    Investigators need all matching rules and the order amounts, but a live alert has only the first
    rule and no amounts. The table is partitioned by date and overwritten on each run.
    """
    flagged = fraud.filter_flagged_orders(read_orders(spark, data_dir))
    return Workspace(spark, work_dir).store(ALERT_HISTORY, flagged)


def avro_fraud_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the Avro orders, which the service does not check, with at most one alert per order.

    The alert comes from the first flagged version, so orders that become suspicious in a later
    version are also detected.
    """
    return fraud.screen_entities(read_entities(spark, data_dir))


def fraud_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts by hour and severity, with affected customers, value at risk and alert rate.

    Value at risk is price times quantity. The rate's denominator is all orders in the hour, flagged
    or not.
    """
    return fraud.summarize_alerts(read_orders(spark, data_dir))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile per customer from their sales, high-value orders and alerts.

    Orders are deduplicated to their earliest record so that redeliveries do not inflate risk.
    """
    return fraud.build_risk_profiles(read_orders(spark, data_dir))


def split_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large purchases split into smaller orders that each pass the rules.

    Returns one row per unflagged order at which the customer's unflagged orders in the trailing
    hour meet or exceed the total-value threshold.
    """
    return fraud.detect_split_orders(read_orders(spark, data_dir))


def customer_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-customer price outliers that fixed thresholds miss.

    An outlier is more than three interquartile ranges above the customer's upper quartile. Only
    customers with at least twelve orders are evaluated.
    """
    return fraud.detect_price_outliers(read_orders(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each severity level against the analysts' verdicts.

    An order's label is its latest verdict. The 'NONE' row holds the rules' false negatives.
    """
    return reviews.rule_backtest(_read_labelled_orders(spark, data_dir))


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, true positives and false positives for alternative thresholds.

    Returns one row per combination of price, quantity and total-value thresholds, so a change can
    be evaluated before rollout.
    """
    return reviews.threshold_sweep(_read_labelled_orders(spark, data_dir))


def alert_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alerts received on the mixed topic with those expected from the rules.

    Returns one row per order whose highest received and highest expected severity differ, with the
    mismatch type in ``finding``.
    """
    return reviews.alert_coverage(read_typed_records(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers who place identical suspicious orders at the same time.

    Two customers are linked if they have flagged orders with the same price, quantity and
    ten-second window. A ring is a connected component. Returns one row per linked customer.
    """
    return rings.assign_rings(rings.find_shared_meetings(read_orders(spark, data_dir)))


def fraud_ring_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each customer to the nearest one with confirmed fraud.

    Uses the same graph as `fraud_rings`, so investigators can work outwards from a confirmed case.
    Customers with no path to a confirmed case are excluded.
    """
    orders = read_orders(spark, data_dir)
    labels = reviews.order_labels(read_input(spark, data_dir, "fraud_reviews"))
    confirmed = rings.get_confirmed_fraud_customers(orders, labels)
    return rings.compute_fraud_distances(confirmed, rings.find_shared_meetings(orders))


def stream_rapid_order_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store an alert for each order that is at least the customer's fifth within a minute.

    This velocity check catches card testing: bursts of small orders that single-order rules miss.
    Redeliveries and retries are deduplicated.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        alerts = start_rapid_order_alerts(
            streams, stream_input(spark, data_dir, "order_feed")
        )
    return alerts.read()


def stream_alert_enrichment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich the mixed topic's alerts with the order amounts they lack, and store the result.

    Each alert is joined to its order's latest record between one hour before and one minute after
    the alert. Unmatched alerts are retained and updated if the record arrives late.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        alerts = start_enriched_alerts(
            streams, stream_topic(spark, data_dir, "mixed_topic")
        )
    return alerts.read()


def _read_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = read_input(spark, data_dir, "fraud_reviews")
    return reviews.labelled_orders(
        read_orders(spark, data_dir), verdicts, ["quantity", "price"]
    )
