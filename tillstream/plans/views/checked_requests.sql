-- The requests of both feeds, with the first reason for refusing each, if any.
SELECT 'json' AS feed, request_id, received_at, customer_id, price, reject_reason
FROM checked_json_requests
UNION ALL
SELECT 'avro', request_id, received_at, customer_id, price, reject_reason
FROM checked_avro_requests
