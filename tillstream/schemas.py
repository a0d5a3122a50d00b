"""Schemas of the input tables and of the DataFrames passed between jobs."""

PRICE_TYPE = "decimal(24,6)"
SALES_TYPE = "decimal(34,6)"
LARGE_SALES_TYPE = "decimal(38,6)"

# A record's position in its topic. Rows with the same position are redelivered duplicates.
POSITION_COLUMNS = ("partition_no", "record_offset")
# A total ordering of records: by event time, then partition and offset.
RECORD_SORT_COLUMNS = ("event_time", *POSITION_COLUMNS)
# The subset of order columns that most analyses need.
ORDER_FACT_COLUMNS = ("customer_id", "quantity", "price", "event_time")

TOPIC_RECORD = """
    record_key binary, record_value binary, topic string,
    partition_no int, record_offset bigint, event_time timestamp,
    headers array<struct<header_key: string, header_value: binary>>
"""

TEXT_RECORD = """
    record_key string, record_value string, topic string,
    partition_no int, record_offset bigint, event_time timestamp
"""

ORDER = """
    partition_no int, record_offset bigint, event_time timestamp, record_key string,
    order_id string, customer_id string, quantity int, price decimal(24,6),
    event_type string, status string, order_ts timestamp_ntz
"""

ENTITY = """
    partition_no int, record_offset bigint, event_time timestamp, record_key string,
    schema_id bigint, order_id string, customer_id string, quantity int, price decimal(10,2),
    status string, created_at timestamp, updated_at timestamp, entity_version bigint,
    channel string, note string
"""

JSON_REQUEST = "request_id bigint, received_at timestamp, request_body string"

AVRO_REQUEST = """
    request_id bigint, received_at timestamp,
    customer_param string, quantity_param string, price_param string
"""

STATS_CALL = "call_id bigint, called_at timestamp, feed string"

FRAUD_REVIEW = (
    "review_id bigint, order_id string, reviewed_at timestamp, is_fraud boolean"
)

SCHEMA_VERSION = (
    "schema_id bigint, subject string, schema_version int, schema_json string"
)


def quarantine_schema(schema: str) -> str:
    """Return the schema for rejected rows: all input columns plus ``reject_reason``."""
    return f"{schema}, reject_reason string"
