-- The rows that come after their hour has closed, for several lifetimes of an hourly window.
WITH judged AS (
    SELECT *, stream_time >= sales_window + to_hours(lifetime_hours) AS is_refused
    FROM (SELECT *, unnest([1, 2, 6, 12, 24, 48, 72]) AS lifetime_hours FROM timed_rows)
)
SELECT lifetime_hours, count(*) FILTER (is_refused) AS refused_count,
    coalesce(sum(price) FILTER (is_refused), 0) AS refused_sales,
    refused_count / count(*) AS refused_share
FROM judged
GROUP BY lifetime_hours
