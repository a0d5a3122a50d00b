-- Each customer's orders, high-value orders and alerts.
SELECT customer_id, count(*) AS order_count, sum(price)::DECIMAL(34, 6) AS total_sales,
    count(*) FILTER (price >= 1000) AS high_value_count, count(severity) AS alert_count,
    arg_max(severity, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity))
        AS worst_severity,
    max(event_time) FILTER (severity IS NOT NULL) AS last_alert_time
FROM first_orders
GROUP BY customer_id
