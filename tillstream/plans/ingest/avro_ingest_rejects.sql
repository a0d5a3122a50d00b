-- The other Avro records, with the first reason that applies.
SELECT partition_no, record_offset, event_time, schema_id, reject_reason, lower(digits) AS value_hex
FROM avro_records
WHERE reject_reason IS NOT NULL
