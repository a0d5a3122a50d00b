-- Attempts that are at least the customer's fifth within a minute.
SELECT *, count(*) OVER (
    PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
) AS recent_count
FROM (SELECT DISTINCT customer_id, order_id, event_time FROM order_feed)
QUALIFY recent_count >= 5
