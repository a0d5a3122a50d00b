-- The windows of both tables that start less than a day before the newest order.
SELECT *
FROM (
    SELECT 'counts' AS store_name, record_key AS window_key, count_window AS window_start,
        count(*) AS order_count, NULL::DECIMAL(34, 6) AS total_sales
    FROM feed_rows
    WHERE record_key IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'sales', customer_id, window_start, order_count, total_sales FROM hourly_sales
)
WHERE window_start > (SELECT max(event_time) - INTERVAL 24 HOUR FROM order_feed)
