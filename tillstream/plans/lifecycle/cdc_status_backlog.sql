-- For each hour with a move, the states that began, ended and stood at its end.
WITH hours AS (
    SELECT DISTINCT status, time_bucket(INTERVAL 1 HOUR, moved_at) AS window_start
    FROM order_states, unnest([valid_from, valid_to]) AS moves(moved_at)
    WHERE moved_at IS NOT NULL
),
compared AS (
    SELECT status, window_start, price,
        time_bucket(INTERVAL 1 HOUR, valid_from) AS entered_in,
        time_bucket(INTERVAL 1 HOUR, valid_to) AS left_in,
        entered_in <= window_start AND (left_in IS NULL OR left_in > window_start) AS stands
    FROM hours
    JOIN order_states USING (status)
)
SELECT status, window_start,
    count(*) FILTER (entered_in = window_start) AS entered_count,
    count(*) FILTER (left_in = window_start) AS left_count,
    count(*) FILTER (stands) AS standing_count,
    coalesce(sum(price) FILTER (stands), 0) AS standing_sales
FROM compared
GROUP BY ALL
