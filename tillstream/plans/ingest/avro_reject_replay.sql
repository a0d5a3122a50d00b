-- Each valid Avro record once; those of the newest schema came in by the replay.
SELECT DISTINCT * EXCLUDE (event_time, record_key, channel, note),
    schema_id IN (SELECT schema_id FROM avro_fields WHERE is_latest) AS recovered
FROM avro_entities
