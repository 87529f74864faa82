WITH ${staged_merge}
SELECT
    time_bucket(INTERVAL 2 MINUTE, event_ts) AS window_start, city, product,
    sum(amount) FILTER (merge_action IS NULL) AS old_revenue,
    sum(amount) FILTER (merge_action IS NOT NULL) AS new_revenue,
    count(*) FILTER (merge_action IS NULL) AS old_orders,
    count(*) FILTER (merge_action IS NOT NULL) AS new_orders,
    count(*) FILTER (is_late AND merge_action IS NULL) AS old_late_count,
    count(*) FILTER (is_late AND merge_action IS NOT NULL) AS new_late_count
FROM (FROM stored UNION ALL BY NAME FROM merged)
WHERE event_ts IS NOT NULL
GROUP BY ALL
HAVING bool_or(merge_action IN ('updated', 'inserted'))
