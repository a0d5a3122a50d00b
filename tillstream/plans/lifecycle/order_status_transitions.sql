-- The moves between the first writes of an order's successive versions.
WITH winners AS (
    SELECT *
    FROM avro_entities
    QUALIFY row_number() OVER (
        PARTITION BY order_id, entity_version ORDER BY event_time, partition_no, record_offset
    ) = 1
),
moves AS (
    SELECT status AS from_status, lead(status) OVER versions AS to_status,
        epoch_ms(lead(updated_at) OVER versions) - epoch_ms(updated_at) AS duration
    FROM winners
    WINDOW versions AS (PARTITION BY order_id ORDER BY entity_version)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(duration) AS mean_ms,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_ms, max(duration) AS max_ms
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
