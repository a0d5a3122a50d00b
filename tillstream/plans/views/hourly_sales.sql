-- Sales per customer and hour.
SELECT customer_id, sales_window AS window_start,
    sum(price)::DECIMAL(34, 6) AS total_sales, count(*) AS order_count
FROM feed_rows
GROUP BY ALL
