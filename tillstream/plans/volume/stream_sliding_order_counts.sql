-- Each keyed order in the thirty five-minute windows that hold it.
SELECT count_window - to_seconds(10 * steps) AS window_start,
    window_start + INTERVAL 300 SECOND AS window_end, count(*) AS order_count,
    sum(price) AS total_sales
FROM feed_rows, range(30) AS back(steps)
WHERE record_key IS NOT NULL
GROUP BY ALL
