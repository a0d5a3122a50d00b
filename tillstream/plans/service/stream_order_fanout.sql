-- Rows, orders and money in each of the application's outputs.
SELECT output_name, row_count, order_count, total_amount::DECIMAL(38, 6) AS total_amount
FROM (
    SELECT 'json_order_ingest', count(*), count(*), coalesce(sum(price), 0) FROM json_orders
    UNION ALL
    SELECT 'json_ingest_rejects', count(*), count(*), NULL
    FROM json_topic ANTI JOIN json_orders USING (partition_no, record_offset)
    UNION ALL
    SELECT 'stream_high_value_route', count(*), count(*), coalesce(sum(price), 0)
    FROM json_orders WHERE price >= 1000
    UNION ALL
    SELECT 'stream_fraud_route', count(*), count(*), NULL
    FROM json_orders WHERE price >= 5000 OR quantity > 100 OR price * quantity >= 10000
    UNION ALL
    SELECT 'stream_order_counts_10s',
        count(DISTINCT (record_key, time_bucket(INTERVAL 10 SECOND, event_time))), count(*), NULL
    FROM json_orders WHERE record_key IS NOT NULL
    UNION ALL
    SELECT 'stream_customer_sales_hourly',
        count(DISTINCT (customer_id, time_bucket(INTERVAL 1 HOUR, event_time))),
        count(*), coalesce(sum(price), 0)
    FROM json_orders
    UNION ALL
    SELECT 'stream_customer_statistics', count(DISTINCT customer_id), count(*),
        coalesce(sum(price), 0)
    FROM json_orders
    UNION ALL
    SELECT 'stream_high_value_notifications', count(*), count(*), NULL
    FROM json_orders WHERE price >= 1000
    UNION ALL
    SELECT 'stream_avro_order_listener', count(*), count(*), coalesce(sum(price), 0)::DECIMAL(38, 6)
    FROM avro_entities
    UNION ALL
    SELECT 'avro_ingest_rejects', count(reject_reason), count(reject_reason), NULL FROM avro_records
    UNION ALL
    SELECT 'stream_avro_order_counts_10s',
        count(DISTINCT (order_id, time_bucket(INTERVAL 10 SECOND, event_time))), count(*), NULL
    FROM avro_entities
    UNION ALL
    SELECT 'stream_avro_customer_sales_hourly',
        count(DISTINCT (customer_id, time_bucket(INTERVAL 1 HOUR, event_time))),
        count(*), coalesce(sum(price), 0)::DECIMAL(38, 6)
    FROM avro_entities
) AS outputs(output_name, row_count, order_count, total_amount)
