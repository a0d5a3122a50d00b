-- The verdicts on the orders of each severity.
SELECT *, fraud_count / nullif(labelled_count, 0) AS fraud_rate,
    fraud_count / nullif(sum(fraud_count) OVER (), 0) AS fraud_share
FROM (
    SELECT coalesce(severity, 'NONE') AS severity, count(*) AS order_count,
        count(is_fraud) AS labelled_count, count(*) FILTER (is_fraud) AS fraud_count
    FROM first_orders
    LEFT JOIN order_labels USING (order_id)
    GROUP BY ALL
)
