"""Customer cardinality and frequency sketches that can be merged across hours and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, HOUR, floor_time
from tillstream.operators.windows import order_count

# 2**14 HyperLogLog registers give a standard error of 0.8% in about 8 KB.
_SKETCH_BITS = 14
# With this many counters, a frequent customer is undercounted by at most 0.1% of all rows.
FREQUENT_COUNTERS = 1000


def build_hourly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of distinct customers per hour."""
    # Hash the id first: the sketch ignores empty strings, but an empty id is a valid customer.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias(
        "customers"
    )
    hour = floor_time("event_time", HOUR).alias("window_start")
    return orders.groupBy(hour).agg(order_count(), sketch)


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct customers per hour, per day and in total."""
    start_by_grain = {
        "hour": F.col("window_start"),
        "day": floor_time("window_start", DAY),
        "total": F.lit(None).cast("timestamp"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    )
    return (
        sketches.select("order_count", "customers", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def merge_frequent_customers(
    summary: DataFrame, orders: DataFrame, num_counters: int = FREQUENT_COUNTERS
) -> DataFrame:
    """Merge orders into a single-row Misra-Gries summary.

    The summary holds ``total_rows`` and fewer than ``num_counters`` counters. The merge follows
    Agarwal et al., "Mergeable Summaries" (2012): sum the counts, keep the top k, then subtract the
    k-th largest from each, where k is ``num_counters``.
    """
    new_counts = orders.select(
        "customer_id", F.lit(1).cast("bigint").alias("estimated_count")
    )
    top_counts = (
        new_counts.union(summary.select(F.inline("counters")))
        .groupBy("customer_id")
        .agg(F.sum("estimated_count").alias("estimated_count"))
        .orderBy(F.desc("estimated_count"), "customer_id")
        .limit(num_counters)
    )
    aggregated = top_counts.agg(
        F.collect_list(F.struct("customer_id", "estimated_count")).alias("leading"),
        F.when(F.count("*") == num_counters, F.min("estimated_count"))
        .otherwise(0)
        .alias("cut"),
    )
    count_field = "estimated_count"
    cutoff = F.col("cut")
    decremented = F.transform(
        F.filter("leading", lambda counter: counter[count_field] > cutoff),
        lambda counter: counter.withField(count_field, counter[count_field] - cutoff),
    )
    row_counts = summary.select("total_rows").union(orders.agg(F.count("*")))
    total_rows = row_counts.agg(F.sum("total_rows")).scalar()
    return aggregated.select(
        total_rows.alias("total_rows"), decremented.alias("counters")
    )


def find_heavy_hitters(
    summary: DataFrame, min_share: float = 0.01, num_counters: int = FREQUENT_COUNTERS
) -> DataFrame:
    """Return customers who may account for ``min_share`` of all rows, allowing for undercounts."""
    estimates = summary.select(F.inline("counters"), "total_rows")
    return estimates.filter(
        F.col("estimated_count")
        >= F.col("total_rows") * (min_share - 1.5 / num_counters)
    )
