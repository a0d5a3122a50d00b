"""Validate order requests and convert them into orders that are ready to publish."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    SECOND,
    floor_time,
    shift_timestamp,
    utc_wall_clock,
)
from tillstream.functions.numerals import (
    exact_decimal,
    is_decimal_numeral,
    needs_rounding,
    whole_number,
)
from tillstream.functions.records import name_based_uuid
from tillstream.operators.json_ingest import CREATED_EVENT, INITIAL_STATUS, with_request
from tillstream.operators.ordered import next_value, with_window_measures
from tillstream.operators.validation import accepted, with_validation_result

# Defaults for parameters omitted from an Avro order request.
DEFAULT_CUSTOMER = "CUST-123"
DEFAULT_QUANTITY = "5"
DEFAULT_PRICE = "99.99"

ORDER_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:tillstream:order")


def check_json_requests(requests: DataFrame) -> DataFrame:
    """Parse each JSON body into a ``request`` struct, setting ``reject_reason`` if invalid."""
    return with_request(requests, F.col("request_body"))


def check_avro_requests(requests: DataFrame) -> DataFrame:
    """Parse request parameters into a ``request`` struct, setting ``reject_reason`` if invalid."""
    quantity = whole_number(F.trim(_or_default("quantity_param", DEFAULT_QUANTITY)))
    price_text = F.trim(_or_default("price_param", DEFAULT_PRICE))
    parsed = requests.withColumns(
        {"_quantity": quantity, "_price": exact_decimal(price_text, 10, 2)}
    )
    request = F.struct(
        _or_default("customer_param", DEFAULT_CUSTOMER).alias("customer_id"),
        F.col("_quantity").alias("quantity"),
        F.col("_price").alias("price"),
    )
    reason = (
        F.when(F.col("_quantity").isNull(), "bad_quantity")
        .when(F.col("_price").isNotNull(), None)
        .when(~is_decimal_numeral(price_text), "bad_price")
        .when(needs_rounding(price_text, 2), "needs_rounding")
        .otherwise("price_range")
    )
    return with_validation_result(parsed, "request", request, reason).drop(
        "_quantity", "_price"
    )


def create_orders(
    validated_requests: DataFrame, feed: str, num_partitions: int = 12
) -> DataFrame:
    """Create one order per accepted request, deriving its partition and offset from the request id.

    The order id is a deterministic UUID based on the request's identity, not its content. Requests
    with identical content create separate orders, while a retry or rerun produces the same id.
    """
    request_key = F.concat_ws(
        "/", F.lit(feed), "request_id", F.unix_micros("received_at")
    )
    return accepted(validated_requests).select(
        F.pmod("request_id", F.lit(num_partitions)).cast("int").alias("partition_no"),
        F.col("request_id").alias("record_offset"),
        F.col("received_at").alias("event_time"),
        name_based_uuid(ORDER_ID_NAMESPACE, request_key).alias("order_id"),
        "request.*",
        F.lit(CREATED_EVENT).alias("event_type"),
        F.lit(INITIAL_STATUS).alias("status"),
        utc_wall_clock(floor_time("received_at", SECOND)).alias("order_ts"),
    )


def build_request_outcomes(
    rejected: DataFrame, published: DataFrame, high_value: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return 'published' or the reject reason per request, with high-value flag and severity."""
    request_id = F.col("record_offset").alias("request_id")
    high_value_flags = high_value.select(request_id, F.lit(True).alias("is_high_value"))
    return (
        published.select(request_id, F.lit("published").alias("outcome"))
        .union(rejected.select("request_id", "reject_reason"))
        .join(high_value_flags, "request_id", "left")
        .join(alerts.select(request_id, "severity"), "request_id", "left")
        .fillna({"is_high_value": False})
    )


def find_duplicate_requests(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return requests whose content exactly matches one received at most ``max_gap`` earlier."""
    id_cols = ["received_at", "request_id"]
    content_cols = requests.drop(*id_cols).columns
    with_next = with_window_measures(
        requests, content_cols, id_cols, repeat=next_value(F.struct(*id_cols))
    )
    return with_next.filter(
        F.col("repeat.received_at") <= shift_timestamp("received_at", max_gap)
    ).select(
        "repeat.request_id",
        "repeat.received_at",
        F.col("request_id").alias("earlier_request_id"),
        F.col("received_at").alias("earlier_received_at"),
    )


def _or_default(param_col: str, default: str) -> Column:
    return F.when(F.col(param_col) != "", F.col(param_col)).otherwise(default)
