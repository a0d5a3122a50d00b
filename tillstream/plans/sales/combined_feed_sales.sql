-- Hourly customer sales from the earliest record of each order in either feed.
WITH earliest AS (
    SELECT *
    FROM (
        SELECT false AS is_avro, * FROM json_orders
        UNION ALL BY NAME
        SELECT true AS is_avro, * FROM avro_entities
    )
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time, is_avro, partition_no, record_offset
    ) = 1
)
SELECT customer_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
    sum(price)::DECIMAL(34, 6) AS total_sales, count(*) AS order_count,
    count(*) FILTER (NOT is_avro) AS json_count, count(*) FILTER (is_avro) AS avro_count
FROM earliest
GROUP BY ALL
