-- JSON sales per customer.
SELECT customer_id, sum(price)::DECIMAL(34, 6) AS total_sales, count(*) AS order_count
FROM json_orders
GROUP BY ALL
