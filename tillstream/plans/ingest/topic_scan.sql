-- Each record of both order topics once.
SELECT feed, partition_no, record_offset, event_time,
    timezone('UTC', event_time)::DATE AS event_date,
    decode(record_key) AS record_key, octet_length(record_value)::INTEGER AS value_length,
    coalesce(len(headers), 0)::INTEGER AS header_count, count(*) AS deliveries
FROM (SELECT 'json' AS feed, * FROM json_topic UNION ALL SELECT 'avro', * FROM avro_topic)
GROUP BY ALL
