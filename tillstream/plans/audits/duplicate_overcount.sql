-- Rows, records and events per hour.
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_key, event_time, order_id, customer_id, quantity, price, event_type,
            status, order_ts
    ) = 1 AS is_first
    FROM feed_rows
)
SELECT sales_window AS window_start, count(*) AS row_count,
    count(*) - count(DISTINCT (partition_no, record_offset)) AS redelivered_count,
    count(DISTINCT (partition_no, record_offset)) - count(*) FILTER (is_first) AS retried_count,
    count(*) FILTER (is_first) AS event_count,
    sum(price)::DECIMAL(34, 6) AS counted_sales,
    (sum(price) FILTER (is_first))::DECIMAL(34, 6) AS true_sales
FROM marked
GROUP BY sales_window
