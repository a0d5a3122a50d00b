-- The accepted requests of both feeds, per ten seconds and per customer and hour.
WITH orders AS (SELECT * FROM checked_requests WHERE reject_reason IS NULL)
SELECT feed, 'sales' AS store_name, customer_id,
    time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
    count(*) AS order_count, sum(price)::DECIMAL(34, 6) AS total_sales
FROM orders
GROUP BY ALL
UNION ALL
SELECT feed, 'counts', NULL, time_bucket(INTERVAL 10 SECOND, received_at), count(*), NULL
FROM orders
GROUP BY ALL
