-- The fields of every registered schema, in wire order. A union is null or a string.
SELECT schema_id, field.key::INTEGER AS place, field.value ->> 'name' AS name,
    json_type(field.value -> 'type') = 'ARRAY' AS is_nullable,
    if(is_nullable, 'string', coalesce(field.value ->> '$.type.type', field.value ->> 'type'))
        AS kind,
    (field.value -> '$.type.symbols')::VARCHAR[] AS symbols,
    schema_id = (
        SELECT arg_max(schema_id, schema_version) FROM schema_versions
        WHERE subject = 'orders-avro-value'
    ) AS is_latest
FROM schema_versions, json_each(schema_json, '$.fields') AS field
