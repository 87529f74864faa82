WITH classified AS (
    SELECT city, amount,
        CASE
            WHEN window_end <= clock - INTERVAL 2 MINUTE THEN 'dropped'
            WHEN window_end > max(event_ts) OVER () - INTERVAL 2 MINUTE THEN 'open'
            ELSE 'emitted'
        END AS fate
    FROM (${clocked_orders})
    UNION ALL
    SELECT city, amount, 'untimed' FROM raw_orders WHERE event_ts IS NULL OR ingest_ts IS NULL
)
SELECT
    city,
    count(*) AS total_rows,
    count(*) FILTER (fate = 'untimed') AS untimed_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'open') AS open_rows,
    count(*) FILTER (fate = 'emitted') AS emitted_rows,
    coalesce(sum(amount), 0) AS total_revenue,
    coalesce(sum(amount) FILTER (fate = 'dropped'), 0) AS dropped_revenue,
    coalesce(sum(amount) FILTER (fate = 'emitted'), 0) AS emitted_revenue
FROM classified
GROUP BY city
