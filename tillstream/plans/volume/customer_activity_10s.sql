-- The active customers of every ten seconds, and the busiest of them.
SELECT count_window AS window_start, sum(orders)::BIGINT AS order_count,
    count(*) AS active_customers,
    first(customer_id ORDER BY orders DESC, customer_id) AS busiest_customer_id,
    max(orders) AS busiest_count
FROM (SELECT count_window, customer_id, count(*) AS orders FROM feed_rows GROUP BY ALL)
GROUP BY count_window
