-- The gaps of more than half an hour between the record times of each topic.
WITH times AS (
    SELECT 'order_feed' AS source_table, event_time FROM order_feed
    UNION SELECT 'json_topic', event_time FROM json_topic
    UNION SELECT 'avro_topic', event_time FROM avro_topic
    UNION SELECT 'mixed_topic', event_time FROM mixed_topic
    UNION SELECT 'change_topic', event_time FROM change_topic
)
SELECT source_table, event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY source_table ORDER BY event_time) AS silent_until,
    epoch_ms(silent_until) - epoch_ms(silent_from) AS silent_ms
FROM times
QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
