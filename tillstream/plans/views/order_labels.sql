-- Each reviewed order's latest verdict.
SELECT order_id, is_fraud
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reviewed_at DESC, review_id DESC) = 1
