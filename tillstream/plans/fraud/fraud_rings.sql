-- Each linked customer with everyone they can reach.
WITH RECURSIVE reachable AS (
    SELECT customer_id AS origin, customer_id FROM customer_links
    UNION
    SELECT origin, linked_id FROM reachable JOIN customer_links USING (customer_id)
)
SELECT origin AS customer_id, min(reachable.customer_id) AS ring_id, count(*) AS ring_size
FROM reachable
GROUP BY origin
