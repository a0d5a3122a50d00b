-- Every state of every database order.
SELECT * FROM order_states
