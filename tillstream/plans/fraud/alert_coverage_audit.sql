-- The orders whose highest expected and received severities differ.
WITH levels AS (
    SELECT order_id, bool_or(record_type = 'order') AS is_known,
        max(CASE
            WHEN price >= 10000 THEN 4
            WHEN price >= 5000 THEN 3
            WHEN quantity > 100 THEN 2
            WHEN price * quantity >= 10000 THEN 1
        END) AS expected,
        max(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity)) AS received
    FROM typed_records
    WHERE record_type IN ('order', 'alert')
    GROUP BY order_id
)
SELECT order_id,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][expected] AS expected_severity,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][received] AS received_severity,
    CASE
        WHEN NOT is_known THEN 'unknown_order'
        WHEN received IS NULL THEN 'missing_alert'
        WHEN expected IS NULL THEN 'unexpected_alert'
        ELSE 'severity_differs'
    END AS finding
FROM levels
WHERE expected IS DISTINCT FROM received
