-- Each object's typed fields, the names that it has, and the names whose values are unusable.
WITH numerals AS (
    SELECT *, regexp_extract(value, '^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',
        ['whole', 'fraction', 'exponent']) AS numeral
    FROM json_members
),
checked AS (
    SELECT *, coalesce(CASE name
        WHEN 'quantity' THEN kind IN ('BIGINT', 'UBIGINT')
            AND try_cast(value AS INTEGER) IS NOT NULL
        WHEN 'ts_ms' THEN kind IN ('BIGINT', 'UBIGINT')
        WHEN 'price' THEN numeral.whole || numeral.fraction <> ''
            AND try_cast(value AS DECIMAL(24, 6)) IS NOT NULL
            AND length(rtrim(numeral.whole || numeral.fraction, '0')) <= greatest(0,
                length(numeral.whole) + coalesce(try_cast(numeral.exponent AS DOUBLE), 0) + 6)
        WHEN 'timestamp' THEN strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = value
        WHEN 'severity' THEN value IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
        ELSE kind = 'VARCHAR'
    END, false) AS is_usable
    FROM numerals
),
objects AS (
    SELECT text, part, list(name) AS names,
        coalesce(list(name) FILTER (NOT is_usable), []) AS unusable,
        map(list(name), list(CASE WHEN is_usable THEN value END)) AS field
    FROM checked
    GROUP BY text, part
)
SELECT text, part, names, unusable, field,
    field['orderId'] AS order_id,
    field['customerId'] AS customer_id,
    field['quantity']::INTEGER AS quantity,
    field['price']::DECIMAL(24, 6) AS price,
    coalesce(field['eventType'], 'ORDER_CREATED') AS event_type,
    coalesce(field['status'], 'PENDING') AS status,
    field['timestamp']::TIMESTAMP AS sent_ts,
    list_has_all(names, ['orderId', 'customerId', 'quantity', 'price']) AS is_whole_order,
    is_whole_order AND NOT list_has_any(unusable,
        ['orderId', 'customerId', 'quantity', 'price', 'eventType', 'status', 'timestamp'])
            AS is_order
FROM objects
