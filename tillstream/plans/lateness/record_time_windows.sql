-- Hourly totals by each of the two clocks.
WITH clocks AS (
    SELECT *, timezone('UTC', date_trunc('hour', order_ts)) AS payload_window FROM feed_rows
),
by_record AS (
    SELECT sales_window AS window_start, count(*) AS orders, sum(price) AS sales,
        count(*) FILTER (payload_window <> sales_window) AS moved
    FROM clocks
    GROUP BY ALL
),
by_payload AS (
    SELECT payload_window AS window_start, count(*) AS orders, sum(price) AS sales FROM clocks
    GROUP BY ALL
)
SELECT window_start,
    coalesce(by_record.orders, 0) AS record_count,
    coalesce(by_record.sales, 0)::DECIMAL(34, 6) AS record_sales,
    coalesce(by_payload.orders, 0) AS payload_count,
    coalesce(by_payload.sales, 0)::DECIMAL(34, 6) AS payload_sales,
    coalesce(moved, 0) AS moved_count
FROM by_record
FULL JOIN by_payload USING (window_start)
