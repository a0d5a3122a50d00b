-- The valid orders of the JSON topic.
SELECT partition_no, record_offset, event_time, decode(record_key) AS record_key,
    order_id, customer_id, quantity, price, event_type, status,
    coalesce(sent_ts, date_trunc('second', timezone('UTC', event_time))) AS order_ts
FROM json_topic
JOIN json_objects ON text = try(decode(record_value))
WHERE part = '$' AND is_order
