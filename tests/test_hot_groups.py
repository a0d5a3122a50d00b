"""Tests that skew-aware operators match their naive, single-task equivalents."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.data import HOUR, timestamp_at, create_df
from tillstream.functions.clock import SECOND
from tillstream.operators import ordered
from tillstream.operators.groups import skew_aware_left_join, with_group_totals
from tillstream.operators.quantiles import estimated_quantiles, exact_quantiles
from tillstream.operators.throttle import throttle_notifications

SCHEMA = "key string, place int, time timestamp, value bigint"


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Use enough shuffle partitions that a group spans several and some hold only that group."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(params=["no hot keys", "hot and ordinary keys"])
def entries(request):
    if request.param != "no hot keys":
        request.getfixturevalue("small_groups_are_hot")
    choice = random.Random(8).choice
    keys = ["hot"] * 30 + [None] * 6 + list("abcdefghijklmnop")
    return [
        {
            "key": choice(keys),
            "place": n,
            "time": timestamp_at(choice(range(40))),
            "value": choice(range(-9, 10)),
        }
        for n in range(400)
    ]


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_builtin_window_functions(spark, entries, keys):
    df = create_df(spark, entries, SCHEMA)
    value = F.col("value")
    sparse_value = F.when(F.col("place") % 97 == 50, value)
    window = Window.partitionBy(F.lit(0), *keys).orderBy("place")
    measures = {
        "number": (ordered.running_count(), F.row_number().over(window)),
        "total": (ordered.running_sum(sparse_value), F.sum(sparse_value).over(window)),
        "greatest": (
            ordered.running_max(sparse_value),
            F.max(sparse_value).over(window),
        ),
        "following": (ordered.next_value(value), F.lead(value).over(window)),
        "whole": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy(F.lit(0), *keys)),
        ),
    }
    assert_same_rows(
        ordered.with_window_measures(
            df, keys, ["place"], **{name: pair[0] for name, pair in measures.items()}
        ),
        df.withColumns({name: pair[1] for name, pair in measures.items()}),
    )


def test_window_measures_distribute_and_number_duplicate_rows(spark):
    duplicates_df = spark.range(0, 8000, 1, 32).select(
        F.lit("k").alias("key"), F.lit(1).alias("place")
    )
    numbered_df = ordered.with_window_measures(
        duplicates_df, ["key"], ["place"], number=ordered.running_count()
    ).checkpoint()
    assert [row[-1] for row in to_sorted_rows(numbered_df)] == list(range(1, 8001))
    assert max_partition_fraction(numbered_df) < 0.3


def test_window_measures_distribute_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(0, 30_000, 1, 8).withColumn("key", key)
    numbered_df = ordered.with_window_measures(
        df, ["key"], ["id"], number=ordered.running_count()
    ).checkpoint()
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(numbered_df, df.withColumn("number", F.row_number().over(window)))
    assert max_partition_fraction(numbered_df) < 0.1


def test_window_measures_survive_loss_of_shuffle_outputs_and_cached_blocks(spark):
    df = spark.range(0, 5000, 1, 8)
    numbered_df = ordered.with_window_measures(
        df, [], ["id"], number=ordered.running_count()
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_info in spark._jsc.sc().getRDDStorageInfo():
        spark_env.blockManager().master().removeRdd(rdd_info.id(), True)
    assert to_sorted_rows(numbered_df) == [(i, i + 1) for i in range(5000)]


def test_group_totals_distribute_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") % 7 > 0, F.col("id") % 999)
    df = spark.range(0, 9000, 1, 32).withColumn("key", key)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals_df = with_group_totals(df, ["key"], total=F.sum("id")).checkpoint()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(totals_df, expected_df)
    assert max_partition_fraction(totals_df) < 0.2


def test_shuffle_join_distributes_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 999)
    df = spark.range(0, 9000, 1, 32).withColumn("key", key)
    counts_df = df.groupBy("key").count().filter("key < 900")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = skew_aware_left_join(df, counts_df, ["key"], "count").checkpoint()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_same_rows(
        joined_df, df.join(counts_df, "key", "left").select("id", "key", "count")
    )
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize(
    "span", [2 * SECOND, 5 * SECOND], ids=["three blocks", "one block"]
)
def test_trailing_sums_include_ties_and_exclude_window_start(spark, entries, span):
    df = create_df(spark, entries, SCHEMA)
    sums_df = ordered.with_trailing_sums(
        df, ["key"], "time", span, total=F.col("value")
    )

    def compute_trailing_sum(row):
        window_rows = (
            other
            for other in entries
            if row["time"] - span < other["time"] <= row["time"]
        )
        return sum(
            other["value"] for other in window_rows if other["key"] == row["key"]
        )

    expected = [(row["place"], compute_trailing_sum(row)) for row in entries]
    assert to_sorted_rows(sums_df.select("place", "total")) == expected


def test_group_totals_match_unordered_window(spark, entries):
    df = create_df(spark, entries, SCHEMA)
    total = F.sum("value")
    assert_same_rows(
        with_group_totals(df, ["key"], total=total),
        df.withColumn("total", total.over(Window.partitionBy("key"))),
    )


def test_exact_quantiles_use_nearest_rank(spark, entries):
    probabilities = {"low": Fraction(1, 4), "top": Fraction(1)}
    actual = exact_quantiles(
        create_df(spark, entries, SCHEMA), ["key"], "value", **probabilities
    ).collect()
    assert len(actual) == len({row["key"] for row in entries})
    for key, count, *quantiles in actual:
        values = sorted(row["value"] for row in entries if row["key"] == key)
        assert count == len(values)
        assert quantiles == [
            values[math.ceil(p * count) - 1] for p in probabilities.values()
        ]


def test_estimated_quantiles_of_high_precision_decimals_are_input_values(spark):
    value = F.expr(
        "CAST(123456789012345678.123456 + id * 1000 AS decimal(24,6))"
    ).alias("value")
    df = spark.range(3).select(F.lit("k").alias("key"), value)
    estimates_df = estimated_quantiles(df, ["key"], "value", [1, 500, 999], 100)
    assert to_sorted_rows(estimates_df.select("key", "estimate")) == to_sorted_rows(df)


@pytest.mark.parametrize("max_walked", [1000, 20])
def test_sequential_and_pointer_doubling_throttling_match_reference_loop(
    spark, max_walked
):
    choice = random.Random(9).choice
    customers = ["hot", "hot", "hot", "warm", *"abcdef"]
    candidates = {
        (choice(customers), timestamp_at(choice(range(40)) * HOUR / 4), choice("xyz"))
        for _ in range(150)
    }
    expected = []
    for customer, event_time, order_id in sorted(candidates):
        last_sent = expected[-1] if expected else None
        if (
            last_sent
            and last_sent[0] == customer
            and event_time < last_sent[1] + HOUR * SECOND
        ):
            expected[-1] = (*last_sent[:3], last_sent[3] + 1)
        else:
            expected.append((customer, event_time, order_id, 0))
    df = spark.createDataFrame(
        sorted(candidates), ["customer_id", "event_time", "order_id"]
    )
    assert to_sorted_rows(throttle_notifications(df, max_walked=max_walked)) == expected
