-- The answer to every statistics call, from the counts of the feed that it asks about.
WITH counted AS (
    SELECT 'json' AS feed, event_time FROM json_orders WHERE record_key IS NOT NULL
    UNION ALL
    SELECT 'avro', event_time FROM avro_entities
),
windows AS (
    SELECT feed AS counted_feed, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start
    FROM counted
),
periods AS (
    SELECT feed, call_id,
        called_at - INTERVAL 300 SECOND AS current_start,
        called_at AS current_end,
        count(*) FILTER (window_start >= called_at - INTERVAL 300 SECOND) AS current_count,
        called_at - INTERVAL 600 SECOND AS previous_start,
        called_at - INTERVAL 300 SECOND AS previous_end,
        count(*) FILTER (window_start <= called_at - INTERVAL 300 SECOND) AS previous_count
    FROM stats_calls
    LEFT JOIN windows
        ON feed = counted_feed
        AND window_start BETWEEN called_at - INTERVAL 600 SECOND AND called_at
    GROUP BY feed, call_id, called_at
)
SELECT *, current_count - previous_count AS change_count,
    if(previous_count > 0, change_count / previous_count * 100, if(current_count > 0, 100, 0))
        AS change_percentage,
    change_count > 0 AS is_increasing
FROM periods
