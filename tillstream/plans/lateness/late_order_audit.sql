-- Each record that is behind its partition's stream time.
SELECT DISTINCT partition_no, record_offset, order_id, event_time, stream_time,
    (epoch_us(stream_time) - epoch_us(event_time)) // 1000 AS lateness_ms,
    stream_time >= count_window + INTERVAL 24 HOUR AS count_window_closed,
    stream_time >= sales_window + INTERVAL 24 HOUR AS sales_window_closed
FROM timed_rows
WHERE event_time < stream_time
