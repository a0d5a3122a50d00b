-- Orders still pending an hour after they first were, once the feed's clock has passed that time.
WITH waits AS (
    SELECT order_id, min(event_time) AS pending_since, pending_since + INTERVAL 1 HOUR AS deadline
    FROM avro_entities
    WHERE status = 'PENDING'
    GROUP BY order_id
)
SELECT order_id, pending_since, deadline,
    min(event_time) FILTER (status <> 'PENDING' AND event_time >= pending_since) AS resolved_at
FROM waits
JOIN avro_entities USING (order_id)
WHERE deadline < (SELECT max(event_time) FROM avro_entities)
GROUP BY ALL
HAVING resolved_at IS NULL OR resolved_at > deadline
