-- Each event once.
SELECT DISTINCT record_key, event_time, order_id, customer_id, quantity, price, event_type, status,
    order_ts
FROM order_feed
