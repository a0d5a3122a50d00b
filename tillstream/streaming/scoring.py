"""Score streaming orders with a scorecard that is retrained as fraud labels arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, floor_time, to_micros, window_number
from tillstream.models.fraud_score import ORDER_FEATURES, with_order_features
from tillstream.models.scorecard import BANDS, SCORECARD_SCHEMA, Scorecard, stored_score
from tillstream.schemas import RECORD_SORT_COLUMNS
from tillstream.sources.scratch import stage_to_parquet
from tillstream.sources.tables import (
    StoredTable,
    TableSpec,
    history_table,
    totals_table,
)
from tillstream.streaming.group import StreamGroup

SCORED_ORDERS = TableSpec(
    "scored_orders",
    """
    order_id string, customer_id string, event_time timestamp, quantity int, price decimal(24,6),
    model_version bigint, fraud_score double
    """,
)
LABELLED_CASES = totals_table(
    "labelled_cases",
    f"known_on timestamp, is_fraud boolean, {' int, '.join(ORDER_FEATURES)} int, count bigint",
    ["count"],
    "known_on",
)
SCORECARDS = history_table(
    "scorecards", f"model_version bigint, last_day bigint, {SCORECARD_SCHEMA}"
)

# The baseline model (version 0), used until labels arrive, ranks orders by rule-based severity.
RULE_SCORECARD = Scorecard(
    -2.0, {"severity_band": [0.5 * level for level in range(BANDS)]}
)
TRAINING_SPAN = 30 * DAY
_MIN_EPOCH_DAY = -(2**31)


def union_orders_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union orders and reviews into one stream, dropping reviews without a fraud label."""
    order_events = orders.select(
        "order_id", "customer_id", "quantity", "price", *RECORD_SORT_COLUMNS
    )
    return order_events.unionByName(
        reviews.filter(F.isnotnull("is_fraud")), allowMissingColumns=True
    )


def score_and_retrain(
    streams: StreamGroup, events: DataFrame, training_span: timedelta = TRAINING_SPAN
) -> StoredTable:
    """Score each order from `union_orders_and_reviews` once, however late its duplicates arrive.

    Every batch with labels retrains the model on cases from the last ``training_span``. A batch
    that covers several days retrains after each day, and an order is scored by the model trained on
    the days before its own. This prevents its own label from leaking into its score. A label
    revised in a later batch counts as a separate training case.
    """
    scored, cases, scorecards = streams.tables(
        SCORED_ORDERS.name, SCORED_ORDERS, LABELLED_CASES, SCORECARDS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features = with_order_features(stage_to_parquet(batch_df))
        known_on = floor_time(F.greatest("event_time", "reviewed_at"), DAY).alias(
            "known_on"
        )
        labelled = features.filter(
            F.isnotnull("is_fraud") & F.expr("is_new OR has_new_verdict")
        )
        cases.append(
            labelled.groupBy(known_on, "is_fraud", *ORDER_FEATURES).count(), batch_id
        )

        latest_model = (
            scorecards.read(before_batch=batch_id)
            .orderBy(F.desc("model_version"))
            .first()
        )
        versions = [latest_model or (0, _MIN_EPOCH_DAY, *vars(RULE_SCORECARD).values())]
        label_days = (
            cases.read_batch(batch_id).select(window_number("known_on", DAY)).distinct()
        )
        for day in sorted(
            {max(day, versions[0][1]) for (day,) in label_days.collect()}
        ):
            model = _train_scorecard(cases, day, training_span)
            if model.weights:
                versions.append(
                    (versions[-1][0] + 1, day, model.intercept, model.weights)
                )
        models = batch_df.sparkSession.createDataFrame(
            versions, SCORECARDS.schema
        ).coalesce(1)
        scorecards.append(
            models.filter(F.col("model_version") > versions[0][0]), batch_id
        )

        version_offset = _count_days_before(
            F.col("event_time"), [day for _, day, *_ in versions[1:]]
        )
        new_orders = features.filter("is_new").withColumn(
            "model_version", version_offset + versions[0][0]
        )
        # Small enough to broadcast: at most one model per label day in the batch, plus the prior one.
        joined = new_orders.join(F.broadcast(models), "model_version")
        scored.append(
            joined.withColumn("fraud_score", stored_score(ORDER_FEATURES)), batch_id
        )

    streams.start(SCORED_ORDERS.name, _get_orders_with_labels(events), process_batch)
    return scored


def _get_orders_with_labels(events: DataFrame) -> DataFrame:
    """Return the first record and latest label of each order in a batch, flagging which are new."""
    record = F.struct(
        "batch_time", *RECORD_SORT_COLUMNS, "customer_id", "quantity", "price"
    )
    label = F.struct("reviewed_at", "review_id", "is_fraud", "batch_time")
    timestamped = events.withColumn("batch_time", F.current_timestamp())
    state = timestamped.groupBy("order_id").agg(
        F.min(F.when(F.isnull("is_fraud"), record)).alias("first"),
        F.max(F.when(F.isnotnull("is_fraud"), label)).alias("verdict"),
        F.max("batch_time").alias("this_batch"),
    )
    return state.filter(F.isnotnull("first")).select(
        "order_id",
        "first.*",
        "verdict.reviewed_at",
        "verdict.is_fraud",
        (F.col("first.batch_time") == F.col("this_batch")).alias("is_new"),
        (F.col("verdict.batch_time") == F.col("this_batch")).alias("has_new_verdict"),
    )


def _train_scorecard(
    cases: StoredTable, last_day: int, training_span: timedelta
) -> Scorecard:
    end_micros = (last_day + 1) * to_micros(DAY)
    training_data = cases.read(
        during=[(end_micros - to_micros(training_span), end_micros - 1)]
    )
    return Scorecard.fit(training_data, ORDER_FEATURES, weight=F.col("count"))


def _count_days_before(time_col: Column, days: list[int]) -> Column:
    event_day = window_number(time_col, DAY)
    return F.size(
        F.filter(F.lit(days).cast("array<bigint>"), lambda day: day < event_day)
    )
