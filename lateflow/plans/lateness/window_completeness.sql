SELECT
    window_start,
    count(*) AS order_count,
    count(*) FILTER (ingest_ts < window_end + INTERVAL 2 MINUTE) AS in_time_orders,
    in_time_orders / order_count AS in_time_share,
    list_sort(list(ingest_ts))[(95 * count(*) + 99) // 100] AS complete_95_ts,
    max(ingest_ts) AS complete_ts
FROM (SELECT *, ${window_bounds} FROM raw_orders WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL)
GROUP BY window_start
