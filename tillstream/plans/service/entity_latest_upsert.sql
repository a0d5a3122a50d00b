-- The first write of each order's highest version.
SELECT order_id, customer_id, quantity, price, status, created_at, updated_at, entity_version
FROM avro_entities
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY entity_version DESC, event_time, partition_no, record_offset
) = 1
