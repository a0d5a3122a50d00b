-- Avro entities as order events keyed by order id.
SELECT order_id, customer_id, quantity, price::DECIMAL(24, 6) AS price,
    'ORDER_CREATED' AS event_type,
    status, timezone('UTC', created_at) AS order_ts, order_id AS record_key,
    partition_no, record_offset, event_time
FROM avro_entities
