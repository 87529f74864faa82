SELECT
    city,
    is_late,
    CASE
        WHEN event_ts IS NULL OR ingest_ts IS NULL THEN 'unknown'
        WHEN ingest_ts < event_ts THEN 'negative'
        WHEN ingest_ts <= event_ts + INTERVAL 2 MINUTE THEN 'on_time'
        ELSE 'late'
    END AS measured,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share
FROM raw_orders
GROUP BY city, is_late, measured
