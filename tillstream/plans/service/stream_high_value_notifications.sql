-- One text message request per high-value JSON order.
SELECT partition_no, record_offset, order_id, customer_id, 'SMS' AS channel
FROM json_orders
WHERE price >= 1000
