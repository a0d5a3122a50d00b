-- The database orders that exist after their last change.
SELECT order_id, customer_id, quantity, price, status, valid_from AS changed_at
FROM order_states
WHERE is_current
