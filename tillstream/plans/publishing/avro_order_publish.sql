-- Each feed row whose price fits, in the Avro wire form.
SELECT partition_no, record_offset, order_id AS record_key, schema_id, value_hex
FROM order_feed
JOIN avro_payloads USING (partition_no, record_offset)
WHERE source = 'order_feed'
