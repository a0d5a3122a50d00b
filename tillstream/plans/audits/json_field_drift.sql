-- The top-level fields of each day's JSON objects.
WITH objects AS (
    SELECT text, timezone('UTC', event_time)::DATE AS event_date,
        count(*) OVER (PARTITION BY event_date) AS day_count
    FROM json_topic
    JOIN json_documents ON text = try(decode(record_value))
)
SELECT event_date, name AS field_name,
    name IN ('orderId', 'customerId', 'quantity', 'price', 'eventType', 'status', 'timestamp')
        AS is_known,
    count(*) AS record_count, count(*) FILTER (kind = 'NULL') AS null_count,
    day_count - count(*) AS absent_count
FROM objects
JOIN json_members USING (text)
WHERE part = '$'
GROUP BY event_date, name, day_count
