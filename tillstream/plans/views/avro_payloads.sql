-- Under the latest schema: each feed order as a new entity, and each entity of the Avro topic.
WITH entities AS (
    SELECT 'avro_topic' AS source, partition_no, record_offset, cents, field
    FROM avro_records
    WHERE reject_reason IS NULL
    UNION
    SELECT 'order_feed', partition_no, record_offset, (price * 100)::HUGEINT, MAP {
        'orderId': order_id, 'customerId': customer_id, 'quantity': quantity::VARCHAR,
        'status': 'PENDING', 'version': '1',
        'createdAt': epoch_ms(event_time)::VARCHAR, 'updatedAt': epoch_ms(event_time)::VARCHAR
    }
    FROM order_feed
    WHERE price = round(price, 2) AND abs(price) < 100000000
),
parts AS (
    SELECT *,
        list_filter(range(1, 6), lambda n: greatest(cents, -cents - 1) < 1::BIGINT << 8 * n - 1)[1]
            AS width,
        CASE kind
            WHEN 'string' THEN hex(encode(field[name]))
            WHEN 'bytes' THEN right(hex((cents + (1::BIGINT << 48))::BIGINT), 2 * width)
            ELSE ''
        END AS content,
        CASE
            WHEN kind IN ('string', 'bytes') THEN length(content) // 2
            WHEN kind = 'enum' THEN list_position(symbols, field[name]) - 1
            ELSE field[name]::HUGEINT
        END AS number,
        if(number >= 0, 2 * number, -2 * number - 1) AS zigzag
    FROM entities
    JOIN avro_fields ON is_latest
),
encoded AS (
    SELECT *, array_to_string([
        printf('%02x', ((zigzag >> 7 * n) % 128 + if(zigzag >> 7 * (n + 1) > 0, 128, 0))::INTEGER)
        FOR n IN range(10) IF n = 0 OR zigzag >> 7 * n > 0
    ], '') || lower(content) AS digits
    FROM parts
)
SELECT source, partition_no, record_offset, schema_id,
    printf('00%08x', schema_id)
        || string_agg(if(is_nullable, coalesce('02' || digits, '00'), digits), '' ORDER BY place)
            AS value_hex
FROM encoded
GROUP BY source, partition_no, record_offset, schema_id
