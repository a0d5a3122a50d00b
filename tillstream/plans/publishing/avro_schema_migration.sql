-- Each valid Avro record under the latest schema.
SELECT partition_no, record_offset, record_key,
    avro_entities.schema_id AS old_schema_id, avro_payloads.schema_id AS new_schema_id, value_hex
FROM avro_entities
JOIN avro_payloads USING (partition_no, record_offset)
WHERE source = 'avro_topic'
