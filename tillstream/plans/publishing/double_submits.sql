-- The requests that come at most ten seconds after an equal one of the same feed.
WITH requests AS (
    SELECT 'json' AS feed, request_id, received_at, [request_body] AS content FROM json_requests
    UNION ALL
    SELECT 'avro', request_id, received_at, [customer_param, quantity_param, price_param]
    FROM avro_requests
)
SELECT feed, request_id, received_at,
    lag(request_id) OVER equals AS earlier_request_id,
    lag(received_at) OVER equals AS earlier_received_at
FROM requests
WINDOW equals AS (PARTITION BY feed, content ORDER BY received_at, request_id)
QUALIFY received_at <= earlier_received_at + INTERVAL 10 SECOND
