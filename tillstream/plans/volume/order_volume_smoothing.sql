-- Each hour's count and all earlier ones of the customer, weighted down by their age.
SELECT customer_id, this.window_start, this.order_count,
    sum(0.1::DOUBLE * earlier.order_count
        * pow(0.9, (epoch(this.window_start) - epoch(earlier.window_start)) / 3600))
            AS smoothed_rate
FROM hourly_sales AS this
JOIN hourly_sales AS earlier USING (customer_id)
WHERE earlier.window_start <= this.window_start
GROUP BY ALL
