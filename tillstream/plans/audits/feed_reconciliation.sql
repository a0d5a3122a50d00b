-- Each order's first JSON record against its first Avro version.
WITH json_side AS (
    SELECT DISTINCT ON (order_id) * FROM json_orders
    ORDER BY event_time, partition_no, record_offset
),
avro_side AS (
    SELECT DISTINCT ON (order_id) *
    FROM avro_entities
    ORDER BY entity_version, event_time, partition_no, record_offset
)
SELECT order_id,
    CASE
        WHEN avro_side.price IS NULL THEN 'json_only'
        WHEN json_side.price IS NULL THEN 'avro_only'
        WHEN json_side.customer_id <> avro_side.customer_id THEN 'customer_differs'
        WHEN json_side.quantity <> avro_side.quantity THEN 'quantity_differs'
        WHEN json_side.price <> avro_side.price THEN 'price_differs'
        ELSE 'equal'
    END AS outcome,
    json_side.price AS json_price, avro_side.price AS avro_price
FROM json_side
FULL JOIN avro_side USING (order_id)
