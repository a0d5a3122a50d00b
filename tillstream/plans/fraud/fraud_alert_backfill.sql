-- Every flagged row with the rules that fired.
SELECT partition_no, record_offset, event_time, order_id, customer_id, quantity, price,
    price >= 5000 AS by_price, quantity > 100 AS by_quantity, order_value >= 10000 AS by_total,
    CASE
        WHEN by_price THEN 'High single order value'
        WHEN by_quantity THEN 'High quantity order'
        ELSE 'High total order value'
    END AS reason,
    severity
FROM feed_rows
WHERE severity IS NOT NULL
