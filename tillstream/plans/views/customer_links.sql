-- Pairs of customers with identical flagged orders in the same ten seconds.
SELECT DISTINCT one.customer_id, other.customer_id AS linked_id
FROM feed_rows AS one
JOIN feed_rows AS other USING (price, quantity, count_window)
WHERE one.severity IS NOT NULL AND one.customer_id <> other.customer_id
