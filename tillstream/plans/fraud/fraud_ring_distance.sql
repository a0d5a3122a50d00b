-- A breadth-first search from the customers with confirmed fraud.
WITH RECURSIVE reached(customer_id, hops, nearest_confirmed_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM order_feed
    JOIN order_labels USING (order_id)
    WHERE is_fraud
    UNION ALL
    SELECT linked_id, min(hops) + 1, min(nearest_confirmed_id)
    FROM reached
    JOIN customer_links USING (customer_id)
    WHERE linked_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY linked_id
)
SELECT * FROM reached
