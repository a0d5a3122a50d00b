-- Sales at four grains.
SELECT ['customer_day', 'customer', 'day', 'total'][grouping(customer_id, event_date) + 1] AS grain,
    customer_id, event_date AS sales_date, sum(price) AS total_sales, count(*) AS order_count,
    count(DISTINCT sales_window) AS active_hours
FROM feed_rows
GROUP BY CUBE (customer_id, event_date)
HAVING count(*) > 0
