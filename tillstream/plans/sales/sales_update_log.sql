-- The customer's hourly totals after each row.
SELECT customer_id, sales_window AS window_start, count(*) OVER so_far AS order_count,
    (sum(price) OVER so_far)::DECIMAL(34, 6) AS total_sales, order_id, event_time
FROM feed_rows
WINDOW so_far AS (
    PARTITION BY customer_id, sales_window ORDER BY event_time, partition_no, record_offset
    ROWS UNBOUNDED PRECEDING
)
