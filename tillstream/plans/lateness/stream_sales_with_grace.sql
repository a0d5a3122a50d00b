-- Hourly customer sales of the rows that came before their hour closed.
SELECT customer_id, sales_window AS window_start, sales_window + INTERVAL 1 HOUR AS window_end,
    sum(price)::DECIMAL(34, 6) AS total_sales, count(*) AS order_count
FROM timed_rows
WHERE stream_time < sales_window + INTERVAL 24 HOUR
GROUP BY ALL
