-- Prices more than three interquartile ranges above the customer's upper quartile.
WITH quartiles AS (
    SELECT customer_id,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS lower_quartile,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM first_orders
    GROUP BY customer_id
    HAVING count(*) >= 12
)
SELECT order_id, customer_id, price, lower_quartile, upper_quartile
FROM first_orders
JOIN quartiles USING (customer_id)
WHERE price > upper_quartile + 3 * (upper_quartile - lower_quartile)
