-- The other JSON records, with the first reason that applies.
SELECT partition_no, record_offset, event_time, decode(record_key) AS record_key,
    CASE
        WHEN record_value IS NULL THEN 'null_value'
        WHEN document IS NULL THEN 'malformed'
        WHEN is_whole_order IS NOT TRUE THEN 'missing_field'
        ELSE 'bad_field'
    END AS reject_reason,
    lower(hex(record_value)) AS value_hex
FROM json_topic
LEFT JOIN json_documents ON json_documents.text = try(decode(record_value))
LEFT JOIN json_objects ON json_objects.text = json_documents.text AND part = '$'
WHERE is_order IS NOT TRUE
