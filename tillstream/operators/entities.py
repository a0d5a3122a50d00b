"""Lifecycle tracking for versioned orders and reconciliation of the Avro and JSON feeds."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, floor_time, shift_timestamp
from tillstream.operators.groups import first_per_key, with_group_totals
from tillstream.operators.json_ingest import INITIAL_STATUS
from tillstream.operators.ordered import next_value, with_window_measures
from tillstream.operators.quantiles import exact_quantiles
from tillstream.operators.windows import SALES_WINDOW, order_count, total_sales
from tillstream.schemas import POSITION_COLUMNS, PRICE_TYPE, RECORD_SORT_COLUMNS
from tillstream.sources.scratch import checkpoint_dataframe

# How long an order may stay pending before it counts as stalled.
PENDING_TIMEOUT = HOUR

_CONTENT_COLUMNS = ("customer_id", "quantity", "price", "status")
ENTITY_STATE_COLUMNS = (*_CONTENT_COLUMNS, "created_at", "updated_at", "entity_version")


def current_entities(entities: DataFrame) -> DataFrame:
    """Return the earliest record of each order's highest version. Also supports streaming."""
    # Bitwise NOT reverses the sort order of versions and, unlike negation, cannot overflow.
    with_sort_key = entities.withColumn("age", F.bitwise_not("entity_version"))
    return first_per_key(
        with_sort_key, ["order_id"], ["age", *RECORD_SORT_COLUMNS], ENTITY_STATE_COLUMNS
    )


def audit_versions(entities: DataFrame) -> DataFrame:
    """Find orders with missing versions or conflicting content for the same version."""
    version = F.col("entity_version")
    versions = entities.groupBy("order_id", version).agg(
        (
            F.min(F.struct(*_CONTENT_COLUMNS)) != F.max(F.struct(*_CONTENT_COLUMNS))
        ).alias("is_conflict")
    )
    version_stats = versions.groupBy("order_id").agg(
        F.max(version).alias("latest_version"),
        F.count("*").alias("version_count"),
        (F.greatest(F.max(version), F.lit(0)) - F.count_if(version >= 1)).alias(
            "missing_count"
        ),
        F.count_if("is_conflict").alias("conflict_count"),
    )
    return version_stats.filter(
        (F.col("missing_count") > 0) | (F.col("conflict_count") > 0)
    )


def summarize_status_transitions(entities: DataFrame) -> DataFrame:
    """Compute counts and duration statistics for status transitions between order versions."""
    state_columns = ["status", "updated_at"]
    versions = checkpoint_dataframe(
        first_per_key(
            entities, ["order_id", "entity_version"], RECORD_SORT_COLUMNS, state_columns
        )
    )
    with_next = with_window_measures(
        versions,
        ["order_id"],
        ["entity_version"],
        next=next_value(F.struct(*state_columns)),
    )
    transitions = checkpoint_dataframe(
        with_next.filter(F.isnotnull("next")).select(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
            (F.unix_millis("next.updated_at") - F.unix_millis("updated_at")).alias(
                "duration"
            ),
        )
    )
    group_keys = ["from_status", "to_status"]
    exact_sum = F.sum(F.col("duration").cast("decimal(20,0)"))
    duration_stats = transitions.groupBy(*group_keys).agg(
        (exact_sum.cast("double") / F.count("*")).alias("mean_ms"),
        F.max("duration").alias("max_ms"),
    )
    medians = exact_quantiles(
        transitions, group_keys, "duration", median_ms=Fraction(1, 2)
    )
    return medians.join(duration_stats, group_keys).select(
        *group_keys,
        F.col("row_count").alias("transition_count"),
        "mean_ms",
        "median_ms",
        "max_ms",
    )


def status_marks(entities: DataFrame) -> DataFrame:
    """Return each order's first pending time and the non-pending event times that could resolve it.

    Keeps the first such time at or after ``pending_since``. All earlier times are kept too, since a
    late-arriving record may move ``pending_since`` back.
    """
    is_pending = F.col("status") == INITIAL_STATUS
    event_time = F.col("event_time")
    events = entities.select("order_id", "status", "event_time")
    events = with_group_totals(
        events, ["order_id"], pending_since=F.min(F.when(is_pending, event_time))
    )
    group_key = (
        F.when(event_time >= F.col("pending_since"), None)
        .otherwise(event_time)
        .alias("own_group")
    )
    first_non_pending_at = F.min(F.when(~is_pending, event_time)).alias("other_at")
    return events.groupBy("order_id", "pending_since", group_key).agg(
        first_non_pending_at, F.max(event_time).alias("last_seen")
    )


def track_pending_orders(
    status_times: DataFrame, timeout: timedelta = PENDING_TIMEOUT
) -> DataFrame:
    """Compute each order's deadline and resolution time from `status_marks`, in batch or streaming.

    ``is_unresolved`` is true if a pending order reached no other status by its ``deadline``.
    """
    orders = status_times.groupBy("order_id").agg(
        F.min("pending_since").alias("pending_since"),
        F.collect_set("other_at").alias("other_times"),
        F.max("last_seen").alias("last_seen"),
    )
    pending_since = F.col("pending_since")
    deadline = shift_timestamp("pending_since", timeout)
    resolved_at = F.array_min(F.filter("other_times", lambda ts: ts >= pending_since))
    is_unresolved = F.coalesce(resolved_at > deadline, pending_since.isNotNull())
    resolution_columns = {
        "deadline": deadline,
        "resolved_at": resolved_at,
        "is_unresolved": is_unresolved,
    }
    return orders.withColumns(resolution_columns).drop("other_times")


def aggregate_sales_across_feeds(
    json_orders: DataFrame, entities: DataFrame
) -> DataFrame:
    """Aggregate hourly customer sales across both feeds, using each order's earliest record."""
    orders = first_per_key(
        _union_feeds(json_orders, entities),
        ["order_id"],
        ["event_time", "is_avro", *POSITION_COLUMNS],
        ["customer_id", "price", "event_time", "is_avro"],
    )
    window_start = floor_time("event_time", SALES_WINDOW).alias("window_start")
    return orders.groupBy("customer_id", window_start).agg(
        total_sales(),
        order_count(),
        F.count_if(~F.col("is_avro")).alias("json_count"),
        F.count_if("is_avro").alias("avro_count"),
    )


def reconcile_orders(json_orders: DataFrame, entities: DataFrame) -> DataFrame:
    """Compare each order's first JSON record with its first Avro version."""

    def first_where(condition: Column) -> Column:
        sort_key = F.when(condition, F.struct("entity_version", *RECORD_SORT_COLUMNS))
        return F.min_by(F.struct("customer_id", "quantity", "price"), sort_key)

    records = _union_feeds(json_orders, entities)
    is_avro = F.col("is_avro")
    first_records = records.groupBy("order_id").agg(
        first_where(~is_avro).alias("json"), first_where(is_avro).alias("avro")
    )
    json, avro = F.col("json"), F.col("avro")
    return first_records.select(
        "order_id",
        F.when(avro.isNull(), "json_only")
        .when(json.isNull(), "avro_only")
        .when(json["customer_id"] != avro["customer_id"], "customer_differs")
        .when(json["quantity"] != avro["quantity"], "quantity_differs")
        .when(json["price"] != avro["price"], "price_differs")
        .otherwise("equal")
        .alias("outcome"),
        json["price"].alias("json_price"),
        avro["price"].cast(entities.schema["price"].dataType).alias("avro_price"),
    )


def _union_feeds(json_orders: DataFrame, entities: DataFrame) -> DataFrame:
    common_columns = [
        "order_id",
        "customer_id",
        "quantity",
        F.col("price").cast(PRICE_TYPE),
        *RECORD_SORT_COLUMNS,
    ]
    return entities.select(
        *common_columns, "entity_version", F.lit(True).alias("is_avro")
    ).union(json_orders.select(*common_columns, F.lit(0), F.lit(False)))
