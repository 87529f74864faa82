WITH clocked AS (${clocked_orders})
SELECT
    delay_minutes,
    (SELECT count(*) FROM clocked) AS timed_rows,
    count(clock) AS dropped_rows,
    count(clock) / (SELECT greatest(count(*), 1) FROM clocked) AS dropped_share,
    coalesce(sum(amount), 0) AS dropped_revenue,
    count(DISTINCT window_end) AS damaged_windows
FROM (SELECT unnest([0, 1, 2, 4, 10, 30, 60, 240]) AS delay_minutes)
LEFT JOIN clocked ON window_end <= clock - to_minutes(delay_minutes)
GROUP BY delay_minutes
