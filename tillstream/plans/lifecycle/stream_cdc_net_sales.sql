-- Each customer's existing orders that are not cancelled.
SELECT customer_id, count(*) AS order_count, sum(price)::DECIMAL(34, 6) AS net_sales
FROM order_states
WHERE is_current AND status <> 'CANCELLED'
GROUP BY customer_id
