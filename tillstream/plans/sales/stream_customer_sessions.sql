-- A customer's rows, split wherever more than half an hour passes.
WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
        + INTERVAL 30 MINUTE AS after_pause
    FROM order_feed
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_time)
        AS pauses
    FROM gaps
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS order_count, sum(price)::DECIMAL(34, 6) AS total_sales
FROM numbered
GROUP BY customer_id, pauses
