-- The valid JSON orders, repeats included.
SELECT * FROM json_orders
