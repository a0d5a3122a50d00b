-- Feed rows with their partition's stream time.
SELECT *, max(event_time) OVER (PARTITION BY partition_no ORDER BY record_offset) AS stream_time
FROM feed_rows
