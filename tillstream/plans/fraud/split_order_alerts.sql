-- Unflagged orders whose customer's unflagged orders of the last hour reach the total limit.
SELECT order_id, customer_id, event_time, count(*) OVER span AS span_count,
    sum(order_value) OVER span AS span_value
FROM first_orders
WHERE severity IS NULL
WINDOW span AS (PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE 3599999999 PRECEDING)
QUALIFY span_value >= 10000
