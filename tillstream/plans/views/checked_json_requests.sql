-- Each JSON request with its amounts, and the first reason for refusing it, if any.
SELECT request_id, received_at, customer_id, quantity, price,
    CASE
        WHEN request_body IS NULL THEN 'null_value'
        WHEN request_body NOT IN (SELECT text FROM json_documents) THEN 'malformed'
        WHEN list_has_all(names, ['customerId', 'quantity', 'price']) IS NOT TRUE
            THEN 'missing_field'
        WHEN list_has_any(unusable, ['customerId', 'quantity', 'price']) THEN 'bad_field'
    END AS reject_reason
FROM json_requests
LEFT JOIN json_objects ON text = request_body AND part = '$'
