-- Flagged rows per hour and severity.
SELECT sales_window AS window_start, severity, count(*) AS alert_count,
    count(DISTINCT customer_id) AS customer_count, sum(order_value) AS value_at_risk,
    count(*) / any_value(hour_count) AS alert_rate
FROM (SELECT *, count(*) OVER (PARTITION BY sales_window) AS hour_count FROM feed_rows)
WHERE severity IS NOT NULL
GROUP BY sales_window, severity
