-- What the JSON routes and window tables hold per hour after an unbroken run.
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
    count(*) AS order_count,
    sum(price) AS total_sales,
    count(DISTINCT customer_id) AS customer_count,
    count(record_key) AS keyed_count,
    count(*) FILTER (price >= 1000) AS high_value_count,
    count(*) FILTER (price >= 5000 OR quantity > 100 OR price * quantity >= 10000) AS alert_count
FROM json_orders
GROUP BY ALL
