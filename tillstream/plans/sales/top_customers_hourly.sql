-- The ten highest sales of each hour.
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY total_sales DESC, customer_id))::INTEGER
        AS sales_rank,
    customer_id, total_sales, order_count,
    sum(total_sales) OVER (PARTITION BY window_start) AS hour_sales
FROM hourly_sales
QUALIFY sales_rank <= 10
