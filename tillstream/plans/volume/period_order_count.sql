-- The keyed orders whose window starts in each period before each call.
WITH periods AS (
    SELECT call_id, period_seconds, called_at - to_seconds(period_seconds) AS period_start,
        called_at AS period_end
    FROM stats_calls, unnest([60, 300, 3600, 86400]) AS lengths(period_seconds)
),
windows AS (SELECT count_window, count(record_key) AS orders FROM feed_rows GROUP BY ALL)
SELECT periods.*, coalesce(sum(orders), 0)::BIGINT AS order_count
FROM periods
LEFT JOIN windows ON count_window BETWEEN period_start AND period_end
GROUP BY ALL
