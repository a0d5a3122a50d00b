-- The records of the mixed topic, read as what their last type header announces.
WITH announced AS (
    SELECT *, try(decode(
        list_filter(headers, lambda header: header.header_key = '__TypeId__')[-1].header_value
    )) AS type_id
    FROM mixed_topic
)
SELECT partition_no, record_offset, event_time,
    CASE
        WHEN type_id = 'org.example.model.OrderEvent' THEN if(is_order, 'order', 'bad_payload')
        WHEN type_id = 'org.example.model.FraudAlert' THEN if(
            order_id || customer_id || field['reason'] || field['severity'] IS NOT NULL
                AND NOT list_contains(unusable, 'timestamp'), 'alert', 'bad_payload')
        ELSE 'unknown_type'
    END AS record_type,
    if(record_type IN ('order', 'alert'), order_id, NULL) AS order_id,
    if(record_type IN ('order', 'alert'), customer_id, NULL) AS customer_id,
    if(record_type = 'order', quantity, NULL) AS quantity,
    if(record_type = 'order', price, NULL) AS price,
    if(record_type = 'alert', field['reason'], NULL) AS reason,
    if(record_type = 'alert', field['severity'], NULL) AS severity
FROM announced
LEFT JOIN json_objects ON text = try(decode(record_value)) AND part = '$'
