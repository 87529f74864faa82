SELECT
    window_start, window_start + INTERVAL 10 MINUTE AS window_end, city,
    count(*) AS order_count, count(*) FILTER (is_late) AS late_count, late_count / order_count AS late_share
FROM (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, broker_ts) - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start
    FROM (${decoded_messages})
)
WHERE window_end <= (SELECT max(broker_ts) FROM order_messages) - INTERVAL 2 MINUTE
GROUP BY window_start, city
