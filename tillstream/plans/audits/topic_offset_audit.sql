-- The offsets of every topic partition, and the gaps between them.
WITH positions AS (
    SELECT 'order_feed' AS source_table, partition_no, record_offset FROM order_feed
    UNION ALL SELECT 'json_topic', partition_no, record_offset FROM json_topic
    UNION ALL SELECT 'avro_topic', partition_no, record_offset FROM avro_topic
    UNION ALL SELECT 'mixed_topic', partition_no, record_offset FROM mixed_topic
    UNION ALL SELECT 'change_topic', partition_no, record_offset FROM change_topic
),
gaps AS (
    SELECT *, greatest(0, record_offset - 1 - lag(record_offset) OVER (
        PARTITION BY source_table, partition_no ORDER BY record_offset
    )) AS gap
    FROM positions
)
SELECT source_table, partition_no, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    count(*) AS row_count, count(*) - count(DISTINCT record_offset) AS redelivered_count,
    last_offset - first_offset + 1 - count(DISTINCT record_offset) AS missing_count,
    count(*) FILTER (gap > 0) AS gap_count, max(gap) AS largest_gap
FROM gaps
GROUP BY source_table, partition_no
