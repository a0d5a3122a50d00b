-- Every statistics call answered from the keyed orders that had arrived by then.
WITH periods AS (
    SELECT call_id,
        called_at - INTERVAL 300 SECOND AS current_start,
        called_at AS current_end,
        count(*) FILTER (count_window >= called_at - INTERVAL 300 SECOND) AS current_count,
        called_at - INTERVAL 600 SECOND AS previous_start,
        called_at - INTERVAL 300 SECOND AS previous_end,
        count(*) FILTER (count_window <= called_at - INTERVAL 300 SECOND) AS previous_count
    FROM stats_calls
    LEFT JOIN (SELECT * FROM timed_rows WHERE record_key IS NOT NULL)
        ON stream_time <= called_at AND count_window >= called_at - INTERVAL 600 SECOND
    GROUP BY call_id, called_at
)
SELECT *, current_count - previous_count AS change_count,
    if(previous_count > 0, change_count / previous_count * 100, if(current_count > 0, 100, 0))
        AS change_percentage,
    change_count > 0 AS is_increasing
FROM periods
