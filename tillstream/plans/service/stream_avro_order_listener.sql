-- Avro records as first-version orders.
SELECT partition_no, record_offset, order_id, customer_id, quantity, price,
    timezone('UTC', created_at) AS order_ts, status, entity_version
FROM avro_entities
