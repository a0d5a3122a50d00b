"""Tests that estimates stay within their error bounds and models generalize to held-out data."""

import random
from datetime import date

import numpy as np
import pytest

from tests.support.compare import to_sorted_rows
from tests.support.data import DAY, HOUR, timestamp_at, create_df, make_order
from tillstream.models.forecast import forecast_day
from tillstream.schemas import ORDER


def compute_roc_auc(predictions):
    fraud_scores = np.array(
        [score for score, is_fraud in predictions if is_fraud is True]
    )
    non_fraud_scores = np.array(
        [score for score, is_fraud in predictions if is_fraud is False]
    )
    return (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2


def assert_rank_errors(estimates, samples, tolerance):
    assert {row[0] for row in estimates} == {key for key, _ in samples}
    for key, per_mille, count, estimate in estimates:
        values = [value for sample_key, value in samples if sample_key == key]
        target_rank = count * per_mille / 1000
        max_error = tolerance * count + 1
        assert count == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= target_rank + max_error
        assert sum(value <= estimate for value in values) >= target_rank - max_error


def test_forecast_ignores_target_day_and_one_off_spike(spark):
    baseline = [make_order(day * DAY + 9 * HOUR) for day in range(4) for _ in range(6)]
    spike = [make_order(DAY + 3 * HOUR) for _ in range(50)]
    target_day_orders = [make_order(4 * DAY + 5 * HOUR) for _ in range(99)]
    hourly_rows = to_sorted_rows(
        forecast_day(
            create_df(spark, baseline + spike + target_day_orders, ORDER),
            date(2024, 1, 5),
        )
    )
    nonzero_counts = {
        start.hour: counts for start, *counts in hourly_rows if any(counts)
    }
    assert nonzero_counts == {5: [99, 0], 9: [0, 6]}
