-- Every record of the Avro topic, with its fields as text and the reason if it is refused.
WITH RECURSIVE framed AS (
    SELECT *, hex(record_value) AS digits,
        CASE WHEN digits LIKE '00________%' THEN ('0x' || digits[3:10])::BIGINT END AS schema_id
    FROM avro_topic
),
progress AS (
    SELECT DISTINCT digits, schema_id, 0 AS place, digits[11:] AS rest,
        MAP {}::MAP(VARCHAR, VARCHAR) AS field
    FROM framed
    UNION ALL
    SELECT digits, schema_id, place + 1, body[length(varint) + 2 * size + 1:],
        map_concat(field, MAP {name: if(is_null, NULL, value)})
    FROM (
        SELECT *,
            if(kind IN ('string', 'bytes') AND NOT is_null, try_cast(number AS INTEGER), 0)::BIGINT
                AS size,
            body[length(varint) + 1:length(varint) + 2 * greatest(size, 0)] AS content,
            CASE kind
                WHEN 'string' THEN try(decode(unhex(content)))
                WHEN 'bytes' THEN nullif(content, '')
                WHEN 'enum' THEN if(number >= 0, symbols[try_cast(number + 1 AS INTEGER)], NULL)
                WHEN 'int' THEN try_cast(number AS INTEGER)::VARCHAR
                ELSE number::VARCHAR
            END AS value
        FROM (
            SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number
            FROM (
                SELECT *, list_sum(list_transform(regexp_extract_all(varint, '..'),
                    lambda byte, n: (('0x' || byte)::INTEGER & 127)::HUGEINT << 7 * (n - 1)))
                        AS zigzag
                FROM (
                    SELECT *, is_nullable AND rest LIKE '00%' AS is_null,
                        if(is_nullable, rest[3:], rest) AS body,
                        if(is_null, '', regexp_extract(body, '^(?:[89A-F].){0,9}[0-7].')) AS varint
                    FROM progress
                    JOIN avro_fields USING (schema_id, place)
                    WHERE NOT is_nullable OR rest[:2] IN ('00', '02')
                )
            )
        )
    )
    WHERE is_null OR (value IS NOT NULL AND length(content) = 2 * size)
),
complete AS (
    SELECT digits, field, try(
        list_sum(list_transform(list_reverse(regexp_extract_all(field['price'], '..')),
            lambda byte, n: ('0x' || byte)::INTEGER::HUGEINT << 8 * (n - 1)))
        - if(field['price'] >= '8', 1::HUGEINT << 4 * length(field['price']), 0)
    ) AS cents
    FROM progress
    ANTI JOIN avro_fields USING (schema_id, place)
    WHERE place > 0
)
SELECT framed.*, field, cents,
    CASE
        WHEN record_value IS NULL THEN 'null_value'
        WHEN schema_id IS NULL THEN 'bad_frame'
        WHEN schema_id NOT IN (SELECT schema_id FROM schema_versions) THEN 'unknown_schema'
        WHEN field IS NULL THEN 'bad_body'
        WHEN field['orderId'] || field['customerId'] || field['quantity'] || field['price']
            || field['status'] || field['createdAt'] || field['updatedAt'] || field['version']
            IS NULL THEN 'missing_field'
        WHEN cents IS NULL OR abs(cents) >= 10000000000 THEN 'price_range'
    END AS reject_reason
FROM framed
LEFT JOIN complete USING (digits)
