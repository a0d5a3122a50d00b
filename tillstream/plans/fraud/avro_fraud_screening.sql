-- The first flagged version of each Avro order.
SELECT order_id, customer_id, entity_version, event_time,
    CASE
        WHEN price >= 5000 THEN 'High single order value'
        WHEN quantity > 100 THEN 'High quantity order'
        ELSE 'High total order value'
    END AS reason,
    CASE
        WHEN price >= 10000 THEN 'CRITICAL'
        WHEN price >= 5000 THEN 'HIGH'
        WHEN quantity > 100 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS severity
FROM avro_entities
WHERE price >= 5000 OR quantity > 100 OR price::DECIMAL(38, 2) * quantity >= 10000
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY entity_version, event_time, partition_no, record_offset
) = 1
