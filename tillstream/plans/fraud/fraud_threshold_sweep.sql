-- Every order tried against every combination of limits.
WITH settings AS (
    SELECT *
    FROM unnest([1000, 2500, 5000, 10000]) AS prices(price_limit),
        unnest([50, 100, 200]) AS quantities(quantity_limit),
        unnest([5000, 10000, 20000]) AS totals(total_limit)
),
tried AS (
    SELECT settings.*, is_fraud,
        price >= price_limit OR quantity > quantity_limit OR order_value >= total_limit AS alerts
    FROM settings
    LEFT JOIN first_orders ON true
    LEFT JOIN order_labels USING (order_id)
)
SELECT price_limit, quantity_limit, total_limit,
    count(*) FILTER (alerts) AS alert_count,
    count(*) FILTER (alerts AND is_fraud) AS caught_count,
    count(*) FILTER (alerts AND NOT is_fraud) AS false_alarm_count,
    count(*) FILTER (is_fraud AND NOT alerts) AS missed_count
FROM tried
GROUP BY ALL
