"""High-value orders, rule-based fraud alerts, and patterns that single-order rules miss."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, MINUTE, floor_time, utc_wall_clock
from tillstream.functions.rules import (
    DEFAULT_RULES,
    Rules,
    order_value,
    severity_level,
    severity_name,
)
from tillstream.operators.groups import (
    deduplicate_orders,
    first_per_key,
    skew_aware_left_join,
)
from tillstream.operators.ordered import with_trailing_sums
from tillstream.operators.quantiles import exact_quantiles
from tillstream.operators.windows import order_count, total_sales
from tillstream.schemas import LARGE_SALES_TYPE, POSITION_COLUMNS, RECORD_SORT_COLUMNS
from tillstream.sources.scratch import checkpoint_dataframe

RAPID_ORDER_SPAN = MINUTE
RAPID_ORDER_COUNT = 5


def with_clearance(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set ``cleared_by`` to the rule thresholds for orders that are neither high-value nor flagged.

    Cleared orders go to separate partitions, so `filter_uncleared_orders` can skip their Parquet
    files. This avoids a sort but reads the input twice: cache it if it is expensive to compute.
    """
    needs_review = F.coalesce(rules.is_high_value() | rules.is_flagged(), F.lit(False))
    cleared = orders.filter(~needs_review).withColumn(
        "cleared_by", _serialize_thresholds(rules)
    )
    return orders.filter(needs_review).unionByName(cleared, allowMissingColumns=True)


def filter_uncleared_orders(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Exclude orders that `with_clearance` cleared under the same thresholds."""
    return orders.filter(~F.col("cleared_by").eqNullSafe(_serialize_thresholds(rules)))


def filter_high_value_orders(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return orders whose price alone meets the high-value threshold."""
    return orders.filter(rules.is_high_value())


def sms_requests(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one SMS request per high-value order. The outbox consumer handles delivery."""
    channel = F.lit("SMS").alias("channel")
    return filter_high_value_orders(orders, rules).select(
        *POSITION_COLUMNS, "order_id", "customer_id", channel
    )


def filter_flagged_orders(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return orders that trigger a fraud rule, with each rule's result, a reason and a severity."""
    return orders.filter(rules.is_flagged()).withColumns(
        {
            "by_price": rules.by_price(),
            "by_quantity": rules.by_quantity(),
            "by_total": rules.by_total(),
            "reason": rules.reason(),
            "severity": rules.severity(),
        }
    )


def build_fraud_alerts(
    orders: DataFrame, rules: Rules = DEFAULT_RULES, raised_at: Column | None = None
) -> DataFrame:
    """Build one alert per flagged order. ``raised_at`` defaults to the processing time."""
    alert_ts = utc_wall_clock(F.current_timestamp() if raised_at is None else raised_at)
    return filter_flagged_orders(orders, rules).select(
        *POSITION_COLUMNS,
        "event_time",
        "record_key",
        "order_id",
        "customer_id",
        "reason",
        "severity",
        alert_ts.alias("alert_ts"),
    )


def screen_entities(entities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one alert per versioned order from its first flagged version."""
    return first_per_key(
        filter_flagged_orders(entities, rules),
        ["order_id"],
        ["entity_version", *RECORD_SORT_COLUMNS],
        ["customer_id", "entity_version", "event_time", "reason", "severity"],
    )


def summarize_alerts(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize alerts by hour and severity: affected customers, value at risk and alert rate."""
    severity = rules.severity()
    # Unflagged orders only contribute to the hourly total, so aggregate them into one row per hour.
    per_customer = orders.groupBy(
        floor_time("event_time", HOUR).alias("window_start"),
        severity.alias("severity"),
        F.when(severity.isNotNull(), F.col("customer_id")).alias("customer_id"),
    ).agg(order_count(), F.sum(order_value()).alias("value"))
    per_severity = per_customer.groupBy("window_start", "severity").agg(
        F.sum("order_count").alias("alert_count"),
        F.count("*").alias("customer_count"),
        F.sum("value").cast(LARGE_SALES_TYPE).alias("value_at_risk"),
    )
    hourly_total = F.sum("alert_count").over(Window.partitionBy("window_start"))
    with_alert_rate = per_severity.withColumn(
        "alert_rate", F.col("alert_count") / hourly_total
    )
    return with_alert_rate.filter(F.isnotnull("severity"))


def build_risk_profiles(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate sales, high-value orders and alerts per customer from deduplicated orders."""
    return (
        deduplicate_orders(orders)
        .groupBy("customer_id")
        .agg(
            order_count(),
            total_sales(),
            F.count_if(rules.is_high_value()).alias("high_value_count"),
            F.count_if(rules.is_flagged()).alias("alert_count"),
            severity_name(F.max(severity_level(rules.severity()))).alias(
                "worst_severity"
            ),
            F.max(F.when(rules.is_flagged(), F.col("event_time"))).alias(
                "last_alert_time"
            ),
        )
    )


def detect_split_orders(
    orders: DataFrame, rules: Rules = DEFAULT_RULES, lookback: timedelta = HOUR
) -> DataFrame:
    """Find unflagged orders where the customer's rolling unflagged total meets ``total_limit``."""
    unflagged = deduplicate_orders(orders).filter(~rules.is_flagged())
    order_values = checkpoint_dataframe(
        unflagged.select(
            "order_id", "customer_id", "event_time", order_value().alias("value")
        )
    )
    rolling_totals = with_trailing_sums(
        order_values,
        ["customer_id"],
        "event_time",
        lookback,
        span_count=F.lit(1),
        span_value=F.col("value"),
    )
    split_orders = rolling_totals.filter(F.col("span_value") >= rules.total_limit)
    return split_orders.withColumn(
        "span_value", F.col("span_value").cast(LARGE_SALES_TYPE)
    ).drop("value")


def deduplicate_order_attempts(orders: DataFrame) -> DataFrame:
    """Return distinct order attempts, dropping redeliveries and retries."""
    return orders.select("customer_id", "order_id", "event_time").distinct()


def detect_rapid_attempts(
    attempts: DataFrame,
    lookback: timedelta = RAPID_ORDER_SPAN,
    min_count: int = RAPID_ORDER_COUNT,
) -> DataFrame:
    """Find attempts where the customer's rolling count over ``lookback`` is at least ``min_count``."""
    rolling_counts = with_trailing_sums(
        attempts, ["customer_id"], "event_time", lookback, recent_count=F.lit(1)
    )
    return rolling_counts.filter(F.col("recent_count") >= min_count)


def detect_price_outliers(
    orders: DataFrame, min_orders: int = 12, iqr_multiplier: int = 3
) -> DataFrame:
    """Find orders priced more than ``iqr_multiplier`` IQRs above their customer's upper quartile."""
    prices = checkpoint_dataframe(deduplicate_orders(orders, ["customer_id", "price"]))
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles = exact_quantiles(prices, ["customer_id"], "price", **probabilities)
    eligible_customers = quartiles.filter(F.col("row_count") >= min_orders)
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    with_quartiles = skew_aware_left_join(
        prices, eligible_customers, ["customer_id"], "row_count"
    )
    return with_quartiles.filter(F.col("price") > q3 + (q3 - q1) * iqr_multiplier).drop(
        "row_count"
    )


def _serialize_thresholds(rules: Rules) -> Column:
    return F.lit(str(astuple(rules)))
