-- Avro sales per customer and hour.
SELECT customer_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    sum(price)::DECIMAL(34, 6) AS total_sales, count(*) AS order_count
FROM avro_entities
GROUP BY ALL
