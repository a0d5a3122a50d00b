-- All keys' counts in the windows that start within the default range.
SELECT record_key, count_window AS window_start, count_window + INTERVAL 10 SECOND AS window_end,
    count(*) AS order_count
FROM feed_rows
WHERE record_key IS NOT NULL
    AND count_window BETWEEN '2024-03-03 06:00:00+00' AND '2024-03-03 12:06:00+00'
GROUP BY ALL
