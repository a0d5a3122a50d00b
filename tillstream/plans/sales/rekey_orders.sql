-- Each customer's rows, numbered in time order.
SELECT customer_id AS record_key,
    row_number() OVER (PARTITION BY customer_id ORDER BY event_time, partition_no, record_offset)
        AS key_sequence,
    order_feed.record_key AS previous_key, order_id, quantity, price, event_time
FROM order_feed
