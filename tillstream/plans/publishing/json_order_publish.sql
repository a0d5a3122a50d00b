-- Each feed row in the JSON wire form.
SELECT partition_no, record_offset, order_id AS record_key,
    '{"orderId":' || to_json(order_id) || ',"customerId":' || to_json(customer_id)
        || ',"quantity":' || quantity || ',"price":' || price
        || ',"eventType":' || to_json(event_type) || ',"status":' || to_json(status)
        || ',"timestamp":"' || strftime(order_ts, '%Y-%m-%dT%H:%M:%S') || '"}' AS record_value,
    'org.example.model.OrderEvent' AS type_id
FROM order_feed
