WITH ${staged_merge}
SELECT
    event_ts::DATE AS event_date,
    count(*) FILTER (merge_action IS NULL) AS rows_before,
    count(*) FILTER (merge_action = 'updated') AS rows_updated,
    count(*) FILTER (merge_action = 'inserted') AS rows_inserted,
    count(*) FILTER (is_late AND merge_action IS NULL) AS late_before,
    count(*) FILTER (is_late AND merge_action IS NOT NULL) AS late_after,
    sum(amount) FILTER (merge_action IS NULL) AS revenue_before,
    sum(amount) FILTER (merge_action IS NOT NULL) AS revenue_after,
    avg(${latency_micros} / 60e6) FILTER (merge_action IS NULL) AS latency_before,
    avg(${latency_micros} / 60e6) FILTER (merge_action IS NOT NULL) AS latency_after
FROM (FROM stored UNION ALL BY NAME FROM merged)
GROUP BY ALL
