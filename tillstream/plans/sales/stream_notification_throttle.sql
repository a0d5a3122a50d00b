-- The first candidate of each customer, then always the first one an hour or more later.
WITH RECURSIVE candidates AS (
    SELECT DISTINCT customer_id, order_id, event_time FROM order_feed WHERE price >= 1000
),
notices AS (
    SELECT customer_id, min(event_time) AS sent_at FROM candidates GROUP BY customer_id
    UNION ALL
    SELECT customer_id, min(event_time)
    FROM notices
    JOIN candidates USING (customer_id)
    WHERE event_time >= sent_at + INTERVAL 1 HOUR
    GROUP BY customer_id
)
SELECT customer_id, sent_at AS event_time,
    first(order_id ORDER BY candidates.event_time, order_id) AS order_id, count(*) - 1 AS held_count
FROM notices
JOIN candidates USING (customer_id)
WHERE candidates.event_time >= sent_at AND candidates.event_time < sent_at + INTERVAL 1 HOUR
GROUP BY customer_id, sent_at
