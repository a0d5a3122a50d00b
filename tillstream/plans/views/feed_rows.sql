-- The order feed with each row's windows, exact value and severity, which is null if unflagged.
SELECT *,
    time_bucket(INTERVAL 10 SECOND, event_time) AS count_window,
    time_bucket(INTERVAL 1 HOUR, event_time) AS sales_window,
    timezone('UTC', event_time)::DATE AS event_date,
    price::DECIMAL(38, 6) * quantity AS order_value,
    CASE
        WHEN price >= 10000 THEN 'CRITICAL'
        WHEN price >= 5000 THEN 'HIGH'
        WHEN quantity > 100 THEN 'MEDIUM'
        WHEN order_value >= 10000 THEN 'LOW'
    END AS severity
FROM order_feed
