-- Each five minutes against the five before.
WITH periods AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS period_start, count(*) AS orders
    FROM order_feed
    WHERE record_key IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT period_start + INTERVAL 5 MINUTE AS period_start, orders FROM periods)
SELECT period_start,
    coalesce(periods.orders, 0) AS current_count,
    coalesce(earlier.orders, 0) AS previous_count,
    current_count - previous_count AS change_count,
    if(previous_count > 0, change_count / previous_count * 100, 100) AS change_percentage,
    change_count > 0 AS is_increasing
FROM periods
FULL JOIN earlier USING (period_start)
