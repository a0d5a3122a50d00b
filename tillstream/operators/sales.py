"""Customer sales reports, built by pre-aggregating orders per customer and window."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOUR,
    floor_time,
    utc_date,
    ntz_to_utc,
    window_number,
)
from tillstream.functions.rules import order_value
from tillstream.operators.ordered import (
    running_count,
    running_sum,
    with_window_measures,
)
from tillstream.operators.periods import with_previous_window, with_change
from tillstream.operators.windows import (
    COUNT_WINDOW,
    SALES_WINDOW,
    customer_sales,
    order_count,
    aggregate_by_window,
    total_sales,
)
from tillstream.schemas import (
    LARGE_SALES_TYPE,
    POSITION_COLUMNS,
    RECORD_SORT_COLUMNS,
    SALES_TYPE,
)


def aggregate_sales_and_value(orders: DataFrame) -> DataFrame:
    """Aggregate hourly sales (price) and order value (price times quantity) per customer."""
    total_value = F.sum(order_value()).cast(LARGE_SALES_TYPE).alias("total_value")
    measures = [total_sales(), order_count(), total_value]
    return aggregate_by_window(orders, ["customer_id"], SALES_WINDOW, measures)


def build_customer_log(orders: DataFrame) -> DataFrame:
    """Rekey orders by customer and add a per-key sequence number for replay in time order."""
    rekeyed = orders.select(
        F.col("customer_id").alias("record_key"),
        F.col("record_key").alias("previous_key"),
        "order_id",
        "quantity",
        "price",
        *RECORD_SORT_COLUMNS,
    )
    numbered = with_window_measures(
        rekeyed, ["record_key"], RECORD_SORT_COLUMNS, key_sequence=running_count()
    )
    return numbered.select(
        "record_key",
        "key_sequence",
        "previous_key",
        "order_id",
        "quantity",
        "price",
        "event_time",
    )


def build_sales_changelog(orders: DataFrame) -> DataFrame:
    """Build the sales table's changelog: the customer's running hourly totals after each order."""
    hour = floor_time("event_time", SALES_WINDOW).alias("window_start")
    updates = with_window_measures(
        orders.select(
            "customer_id", hour, "order_id", "price", "event_time", *POSITION_COLUMNS
        ),
        ["customer_id", "window_start"],
        RECORD_SORT_COLUMNS,
        order_count=running_count(),
        total_sales=running_sum(F.col("price")),
    )
    return updates.select(
        "customer_id",
        "window_start",
        "order_count",
        "total_sales",
        "order_id",
        "event_time",
    )


def compare_hourly_sales(orders: DataFrame) -> DataFrame:
    """Compare each customer's sales hour over hour, including drops to zero."""
    with_previous = with_previous_window(
        customer_sales(orders),
        keys=["customer_id"],
        start="window_start",
        size=SALES_WINDOW,
        value="total_sales",
        measure="sales",
    )
    return with_change(with_previous, "sales")


def rank_top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by sales in each hour, with that hour's total sales."""
    # Spark applies a rank limit in every task before the shuffle, so a skewed hour stays parallel.
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("total_sales"), "customer_id"
    )
    ranked = customer_sales(orders).withColumn(
        "sales_rank", F.row_number().over(rank_window)
    )
    hour_sales = F.sum("price").cast(LARGE_SALES_TYPE).alias("hour_sales")
    hourly_totals = aggregate_by_window(orders, [], SALES_WINDOW, [hour_sales]).drop(
        "window_end"
    )
    return (
        ranked.filter(F.col("sales_rank") <= top_n)
        .select(
            "window_start", "sales_rank", "customer_id", "total_sales", "order_count"
        )
        .join(hourly_totals, "window_start")
    )


def summarize_customer_activity(orders: DataFrame) -> DataFrame:
    """Return the order count, active customer count and busiest customer per ten-second window."""
    per_customer = aggregate_by_window(
        orders, ["customer_id"], COUNT_WINDOW, [F.count("*").alias("orders")]
    )
    return per_customer.groupBy("window_start").agg(
        F.sum("orders").alias("order_count"),
        F.count("*").alias("active_customers"),
        F.min_by("customer_id", F.struct(-F.col("orders"), "customer_id")).alias(
            "busiest_customer_id"
        ),
        F.max("orders").alias("busiest_count"),
    )


def roll_up_sales(hourly_sales: DataFrame) -> DataFrame:
    """Roll up hourly customer sales to four grains: customer-day, customer, day and grand total.

    Hourly subtotals across all customers are added first. Every grain then has one input row per
    active hour, which avoids a distinct count.
    """
    measures = [
        F.sum("total_sales").cast(LARGE_SALES_TYPE).alias("total_sales"),
        F.sum("order_count").alias("order_count"),
    ]
    hourly_totals = hourly_sales.groupingSets(
        [["window_start", "customer_id"], ["window_start"]],
        "window_start",
        "customer_id",
    ).agg(*measures)
    rolled_up = (
        hourly_totals.withColumn("sales_date", utc_date("window_start"))
        .groupingSets(
            [["customer_id", "sales_date"], ["customer_id"]],
            "customer_id",
            "sales_date",
        )
        .agg(*measures, F.count("*").alias("active_hours"))
    )
    has_customer = F.isnotnull("customer_id")
    has_date = F.isnotnull("sales_date")
    grain = (
        F.when(has_customer & has_date, "customer_day")
        .when(has_customer, "customer")
        .when(has_date, "day")
        .otherwise("total")
    )
    return rolled_up.select(grain.alias("grain"), "*")


def compare_sales_by_time_source(orders: DataFrame) -> DataFrame:
    """Compare hourly counts and sales by record timestamp with those by payload timestamp."""
    hour_pair_totals = orders.groupBy(
        floor_time("event_time", HOUR).alias("record_hour"),
        floor_time(ntz_to_utc(F.col("order_ts")), HOUR).alias("payload_hour"),
    ).agg(order_count(), total_sales())
    exploded = hour_pair_totals.select(
        "*",
        F.posexplode(F.array("record_hour", "payload_hour")).alias(
            "clock", "window_start"
        ),
    )
    is_record_time = F.col("clock") == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    hours_differ = F.col("record_hour") != F.col("payload_hour")
    return exploded.groupBy("window_start").agg(
        sum_if("order_count", is_record_time).alias("record_count"),
        sum_if("total_sales", is_record_time).cast(SALES_TYPE).alias("record_sales"),
        sum_if("order_count", ~is_record_time).alias("payload_count"),
        sum_if("total_sales", ~is_record_time).cast(SALES_TYPE).alias("payload_sales"),
        sum_if("order_count", is_record_time & hours_differ).alias("moved_count"),
    )


def smooth_order_rates(orders: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially smooth each customer's hourly order count, treating idle hours as zero."""
    hourly_counts = aggregate_by_window(orders, ["customer_id"], HOUR, [order_count()])
    hour = window_number("window_start", HOUR)
    # The rate is a running sum of counts scaled by a power of the decay. Exponents are relative to
    # the start of a block of hours to avoid overflow. Weights decay by a factor of 1e100 per block,
    # so anything older than the previous block is far below double precision.
    decay = 1 - alpha
    block_hours = math.ceil(-100 / math.log10(decay))
    block_start = hour - F.pmod(hour, F.lit(block_hours))
    target_blocks = F.array(block_start, block_start + block_hours)
    exploded = hourly_counts.withColumn("stretch", F.explode(target_blocks))
    scale = F.pow(F.lit(decay), hour - F.col("stretch"))
    running_window = Window.partitionBy("customer_id", "stretch").orderBy(
        "window_start"
    )
    rate = alpha * scale * F.sum(F.col("order_count") / scale).over(running_window)
    return (
        exploded.withColumn("smoothed_rate", rate)
        .filter(F.col("stretch") == block_start)
        .select("customer_id", "window_start", "order_count", "smoothed_rate")
    )
