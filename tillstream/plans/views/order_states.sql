-- Every state of every database order, with the time for which it was valid.
WITH placed AS (
    SELECT change_texts.*, min((partition_no, record_offset)) AS first_position
    FROM change_texts
    JOIN change_topic ON text = record_value
    GROUP BY ALL
)
SELECT order_id, row_number() OVER applied AS change_no, customer_id, quantity, price, status,
    changed_at AS valid_from, lead(changed_at) OVER applied AS valid_to,
    valid_to IS NULL AS is_current
FROM placed
WINDOW applied AS (PARTITION BY order_id ORDER BY changed_at, first_position)
QUALIFY op <> 'd'
