-- Sales and value per customer and hour.
SELECT customer_id, sales_window AS window_start, sales_window + INTERVAL 1 HOUR AS window_end,
    sum(price)::DECIMAL(34, 6) AS total_sales, count(*) AS order_count,
    sum(order_value) AS total_value
FROM feed_rows
GROUP BY ALL
