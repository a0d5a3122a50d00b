-- Totals of timely keyed rows, for the windows that have closed in every partition.
SELECT count_window AS window_start, count_window + INTERVAL 10 SECOND AS window_end,
    count(*) AS order_count
FROM timed_rows
WHERE record_key IS NOT NULL
    AND stream_time < count_window + INTERVAL 24 HOUR
    AND count_window + INTERVAL 24 HOUR <= ALL (
        SELECT max(event_time) FROM order_feed GROUP BY partition_no
    )
GROUP BY ALL
