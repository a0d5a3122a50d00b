-- What becomes of each JSON request: published or refused, routed as high value, alerted on.
SELECT request_id, coalesce(reject_reason, 'published') AS outcome,
    reject_reason IS NULL AND price >= 1000 AS is_high_value,
    CASE
        WHEN reject_reason IS NOT NULL THEN NULL
        WHEN price >= 10000 THEN 'CRITICAL'
        WHEN price >= 5000 THEN 'HIGH'
        WHEN quantity > 100 THEN 'MEDIUM'
        WHEN price::DECIMAL(38, 6) * quantity >= 10000 THEN 'LOW'
    END AS severity
FROM checked_json_requests
