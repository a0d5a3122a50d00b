-- Records by how many quarters of an hour their sender's clock is ahead of their own time.
WITH readings AS (
    SELECT 'orders' AS feed, event_time, timezone('UTC', order_ts) AS sender_time FROM order_feed
    UNION ALL SELECT 'avro', event_time, updated_at FROM avro_entities
),
offsets AS (
    SELECT *, floor((floor(epoch(sender_time)) - floor(epoch(event_time)) + 450) / 900) AS quarters
    FROM readings
)
SELECT feed, if(abs(quarters) <= 56, quarters * 15, NULL)::INTEGER AS offset_minutes,
    count(*) AS record_count, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM offsets
GROUP BY ALL
