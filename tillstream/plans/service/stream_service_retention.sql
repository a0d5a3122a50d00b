-- The timely rows of both feeds in the windows that some partition is not yet a day past.
WITH accepted AS (
    SELECT 'json' AS feed, partition_no, record_offset, event_time, record_key, customer_id, price
    FROM json_orders
    UNION ALL
    SELECT 'avro', partition_no, record_offset, event_time, order_id, customer_id, price
    FROM avro_entities
),
timed AS (
    SELECT *,
        max(event_time) OVER (PARTITION BY feed, partition_no ORDER BY record_offset) AS stream_time
    FROM accepted
),
placed AS (
    SELECT feed, 'sales' AS store_name, customer_id AS window_key,
        time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, price, stream_time
    FROM timed
    UNION ALL
    SELECT feed, 'counts', record_key, time_bucket(INTERVAL 10 SECOND, event_time), NULL, stream_time
    FROM timed
    WHERE record_key IS NOT NULL
),
clocks AS (
    SELECT feed, max(event_time) AS reached
    FROM (
        SELECT 'json' AS feed, partition_no FROM json_topic
        UNION SELECT 'avro', partition_no FROM avro_topic
    )
    LEFT JOIN accepted USING (feed, partition_no)
    GROUP BY feed, partition_no
),
slowest AS (
    SELECT feed, if(count(reached) = count(*), min(reached), NULL) AS reached FROM clocks GROUP BY feed
)
SELECT feed, store_name, window_key, window_start,
    count(*) AS order_count, sum(price)::DECIMAL(34, 6) AS total_sales
FROM placed
JOIN slowest USING (feed)
WHERE greatest(stream_time, reached) < window_start + INTERVAL 24 HOUR
GROUP BY ALL
