"""Unsupervised per-customer anomaly scoring for orders.

The features are log-transformed price, quantity and time since the customer's previous order. The
score is the leave-one-out Mahalanobis distance from the customer's other orders, so the features
are evaluated jointly and an outlier cannot skew its own baseline. Estimates for customers with few
orders are shrunk towards the population.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, SECOND, to_micros
from tillstream.operators.groups import deduplicate_orders, with_group_totals
from tillstream.operators.ordered import next_value, with_window_measures
from tillstream.sources.scratch import checkpoint_dataframe

_FEATURES = ("log_price", "log_quantity", "log_pause")
_FEATURE_PAIRS = list(combinations_with_replacement(_FEATURES, 2))
# Keeps distances finite when a feature has zero variance.
_MIN_VARIANCE = 0.01


def compute_anomaly_scores(orders: DataFrame, prior_orders: int = 5) -> DataFrame:
    """Deduplicate orders and add ``pause_seconds`` and an ``anomaly_score`` in standard deviations.

    The population prior is weighted as ``prior_orders`` additional orders per customer.
    """
    features_df = checkpoint_dataframe(
        _build_features(checkpoint_dataframe(deduplicate_orders(orders)))
    )
    terms = {a: F.col(a) for a in _FEATURES} | {
        f"{a}_{b}": F.col(a) * F.col(b) for a, b in _FEATURE_PAIRS
    }
    global_means = features_df.agg(
        *(F.avg(term).alias(name) for name, term in terms.items())
    ).first()
    sums = {f"sum_{name}": F.sum(term) for name, term in terms.items()}
    effective_count = F.col("orders") - 1 + prior_orders
    moments = with_group_totals(
        features_df, ["customer_id"], orders=F.count("*"), **sums
    ).withColumns(
        {
            f"mean_{name}": (
                F.col(f"sum_{name}") - term + prior_orders * (global_means[name] or 0)
            )
            / effective_count
            for name, term in terms.items()
        }
    )
    output_columns = [
        "order_id",
        "customer_id",
        "event_time",
        "quantity",
        "price",
        "pause_seconds",
    ]
    return _with_mahalanobis_distance(moments, "anomaly_score").select(
        *output_columns, "anomaly_score"
    )


def _build_features(orders: DataFrame) -> DataFrame:
    def signed_log(value: Column) -> Column:
        return F.signum(value) * F.log1p(F.abs(value.cast("double")))

    reverse_time_df = orders.withColumn("backwards", -F.unix_micros("event_time"))
    previous = next_value(F.col("backwards"))
    lagged_df = with_window_measures(
        reverse_time_df, ["customer_id"], ["backwards", "order_id"], previous=previous
    )
    gap_seconds = (F.col("previous") - F.col("backwards")) / to_micros(SECOND)
    # A customer's first order has no previous order, so impute a one-day gap.
    values = (
        F.col("price"),
        F.col("quantity"),
        F.coalesce(gap_seconds, F.lit(DAY / SECOND)),
    )
    features = (signed_log(value).alias(name) for name, value in zip(_FEATURES, values))
    return lagged_df.select(
        *orders.columns, gap_seconds.alias("pause_seconds"), *features
    )


def _with_mahalanobis_distance(moments: DataFrame, output_column: str) -> DataFrame:
    """Add the Mahalanobis distance by decorrelating each feature from the preceding ones."""

    def covariance(a: str, b: str) -> Column:
        raw_covariance = F.col(f"mean_{a}_{b}") - F.col(f"mean_{a}") * F.col(
            f"mean_{b}"
        )
        return raw_covariance + (_MIN_VARIANCE if a == b else 0)

    df = moments.withColumns(
        {f"off_{a}": F.col(a) - F.col(f"mean_{a}") for a in _FEATURES}
        | {f"cov_{a}_{b}": covariance(a, b) for a, b in _FEATURE_PAIRS}
    )
    for next_index, pivot in enumerate(_FEATURES[:-1], 1):
        remaining = _FEATURES[next_index:]
        slopes = {
            a: F.col(f"cov_{pivot}_{a}") / F.col(f"cov_{pivot}_{pivot}")
            for a in remaining
        }
        df = df.withColumns(
            {
                f"off_{a}": F.col(f"off_{a}") - slopes[a] * F.col(f"off_{pivot}")
                for a in remaining
            }
            | {
                f"cov_{a}_{b}": F.col(f"cov_{a}_{b}")
                - slopes[a] * F.col(f"cov_{pivot}_{b}")
                for a, b in combinations_with_replacement(remaining, 2)
            }
        )
    squared_z_scores = (
        F.col(f"off_{a}") ** 2 / F.col(f"cov_{a}_{a}") for a in _FEATURES
    )
    return df.withColumn(output_column, F.sqrt(sum(squared_z_scores)))
