-- Runs of minutes with at least five orders and three times the previous hour's mean.
WITH minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS started, count(*) AS orders
    FROM order_feed
    GROUP BY ALL
),
surging AS (
    SELECT *
    FROM minutes
    QUALIFY orders >= 5 AND orders * 60 >= 3 * coalesce(sum(orders) OVER (
        ORDER BY started RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)
),
runs AS (SELECT *, started - to_minutes(row_number() OVER (ORDER BY started)) AS run FROM surging)
SELECT min(started) AS surge_start, max(started) + INTERVAL 1 MINUTE AS surge_end,
    sum(orders)::BIGINT AS order_count, max(orders) AS peak_count,
    first(started ORDER BY orders DESC, started) AS peak_minute
FROM runs
GROUP BY run
