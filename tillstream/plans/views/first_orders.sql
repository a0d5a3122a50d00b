-- Each order id once, by its earliest row.
SELECT *
FROM feed_rows
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY event_time, partition_no, record_offset
) = 1
