-- The valid entities of the Avro topic.
SELECT partition_no, record_offset, event_time, decode(record_key) AS record_key, schema_id,
    field['orderId'] AS order_id,
    field['customerId'] AS customer_id,
    field['quantity']::INTEGER AS quantity,
    (cents::DECIMAL(12, 0) * 0.01)::DECIMAL(10, 2) AS price,
    field['status'] AS status,
    timezone('UTC', epoch_ms(field['createdAt']::BIGINT)) AS created_at,
    timezone('UTC', epoch_ms(field['updatedAt']::BIGINT)) AS updated_at,
    field['version']::BIGINT AS entity_version,
    field['channel'] AS channel,
    field['note'] AS note
FROM avro_records
WHERE reject_reason IS NULL
