-- The changes that do not follow from the same order's change before them.
WITH placed AS (
    SELECT change_texts.*, partition_no, record_offset,
        {'customer': customer_id, 'quantity': quantity, 'price': price, 'status': status} AS state
    FROM change_texts
    JOIN change_topic ON text = record_value
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY partition_no, record_offset) = 1
),
claims AS (
    SELECT text,
        {'customer': customer_id, 'quantity': quantity, 'price': price, 'status': status} AS claim
    FROM json_objects
    WHERE part = 'before' AND is_order
)
SELECT partition_no, record_offset, order_id,
    lag(changed_at) OVER applied AS lost_after, changed_at AS lost_before,
    CASE
        WHEN lag(op, 1, 'd') OVER applied = 'd' THEN if(op IN ('u', 'd'), 'lost_create', NULL)
        WHEN op = 'c' THEN 'lost_delete'
        WHEN op <> 'r' AND claim <> lag(state) OVER applied THEN 'lost_update'
    END AS finding
FROM placed
LEFT JOIN claims USING (text)
WINDOW applied AS (PARTITION BY order_id ORDER BY changed_at, partition_no, record_offset)
QUALIFY finding IS NOT NULL
