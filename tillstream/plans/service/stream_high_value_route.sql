-- The JSON orders priced at 1000 or more.
SELECT record_key, event_time, order_id, customer_id, quantity, price, event_type, status, order_ts
FROM json_orders
WHERE price >= 1000
