-- Avro records per day and schema id.
SELECT timezone('UTC', event_time)::DATE AS event_date, schema_id, subject, schema_version,
    count(*) AS record_count, count(*) FILTER (reject_reason IS NULL) AS accepted_count,
    max(event_time) AS last_seen
FROM avro_records
LEFT JOIN schema_versions USING (schema_id)
GROUP BY ALL
