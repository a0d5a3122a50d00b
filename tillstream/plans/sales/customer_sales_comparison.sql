-- Each customer's hour against the one before.
WITH earlier AS (
    SELECT customer_id, window_start + INTERVAL 1 HOUR AS window_start, total_sales
    FROM hourly_sales
)
SELECT customer_id, window_start,
    coalesce(hourly_sales.total_sales, 0) AS current_sales,
    coalesce(earlier.total_sales, 0) AS previous_sales,
    current_sales - previous_sales AS change_sales,
    if(previous_sales > 0, change_sales::DOUBLE / previous_sales::DOUBLE * 100,
        if(current_sales > 0, 100, 0)) AS change_percentage,
    change_sales > 0 AS is_increasing
FROM hourly_sales
FULL JOIN earlier USING (customer_id, window_start)
