-- Each Avro request with its defaults filled in, and the first reason for refusing it, if any.
WITH parameters AS (
    SELECT *, trim(coalesce(nullif(quantity_param, ''), '5'), ' ') AS quantity,
        trim(coalesce(nullif(price_param, ''), '99.99'), ' ') AS price_text,
        regexp_extract(price_text, '^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',
            ['whole', 'fraction', 'exponent']) AS numeral
    FROM avro_requests
)
SELECT request_id, received_at, coalesce(nullif(customer_param, ''), 'CUST-123') AS customer_id,
    try_cast(try_cast(price_text AS DOUBLE) AS DECIMAL(10, 2)) AS price,
    CASE
        WHEN NOT regexp_full_match(quantity, '[+-]?[0-9]+')
            OR try_cast(quantity AS INTEGER) IS NULL THEN 'bad_quantity'
        WHEN numeral.whole || numeral.fraction = '' THEN 'bad_price'
        WHEN length(rtrim(numeral.whole || numeral.fraction, '0')) > greatest(0,
            length(numeral.whole) + coalesce(try_cast(numeral.exponent AS DOUBLE), 0) + 2)
            THEN 'needs_rounding'
        WHEN abs(price_text::DOUBLE) >= 100000000 THEN 'price_range'
    END AS reject_reason
FROM parameters
