-- Hourly customer sales with the daily loads that brought them.
SELECT customer_id, sales_window AS window_start, sum(price)::DECIMAL(34, 6) AS total_sales,
    count(*) AS order_count, count(DISTINCT load_date) AS load_count,
    max(load_date) AS last_load_date
FROM (SELECT *, timezone('UTC', stream_time)::DATE AS load_date FROM timed_rows)
GROUP BY ALL
