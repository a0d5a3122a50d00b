-- Every record of the change feed, parsed where it is a usable change.
SELECT partition_no, record_offset, record_key, record_value,
    CASE WHEN record_value IS NULL THEN 'tombstone' WHEN op IS NULL THEN 'invalid' ELSE 'change' END
        AS record_type,
    op, changed_at, order_id, customer_id, quantity, price, status
FROM change_topic
LEFT JOIN change_texts ON text = record_value
