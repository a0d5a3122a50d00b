-- JSON orders per record key and ten seconds.
SELECT record_key, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end, count(*) AS order_count
FROM json_orders
WHERE record_key IS NOT NULL
GROUP BY ALL
