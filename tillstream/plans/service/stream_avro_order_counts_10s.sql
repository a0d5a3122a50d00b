-- Avro records per order id and ten seconds.
SELECT order_id, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end, count(*) AS order_count
FROM avro_entities
GROUP BY ALL
