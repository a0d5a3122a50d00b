-- The texts of the change feed that are usable changes.
SELECT text, envelope.field['op'] AS op,
    timezone('UTC', epoch_ms(envelope.field['ts_ms']::BIGINT)) AS changed_at,
    image.order_id, image.customer_id, image.quantity, image.price, image.status
FROM json_objects AS envelope
JOIN json_objects AS image USING (text)
WHERE envelope.part = '$' AND op IN ('r', 'c', 'u', 'd') AND changed_at IS NOT NULL
    AND image.part = if(op = 'd', 'before', 'after') AND image.is_order
