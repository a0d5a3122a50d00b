-- The requests of both feeds that are not published, with the first reason that applies.
SELECT feed, request_id, received_at, reject_reason
FROM checked_requests
WHERE reject_reason IS NOT NULL
