WITH RECURSIVE
timed AS (
    SELECT city, date_trunc('hour', ingest_ts) AS ingest_hour, greatest(${latency_micros}, 0) // 1000000 AS seconds
    FROM raw_orders
    WHERE city IS NOT NULL AND event_ts IS NOT NULL AND ingest_ts IS NOT NULL
),
hours AS MATERIALIZED (
    SELECT city, ingest_hour, list_sort(list(seconds))[(95 * count(*) + 99) // 100] AS p95_seconds,
        row_number() OVER (PARTITION BY city ORDER BY ingest_hour) AS step
    FROM timed
    GROUP BY city, ingest_hour
),
allowances (city, step, allowance_seconds) AS (
    SELECT city, step, 120::BIGINT FROM hours WHERE step = 1
    UNION ALL
    SELECT city, step + 1, (4 * allowance_seconds + p95_seconds) // 5 FROM allowances JOIN hours USING (city, step)
)
SELECT
    city, ingest_hour, count(*) AS order_count, p95_seconds, allowance_seconds,
    count(*) FILTER (seconds > allowance_seconds) AS over_allowance,
    count(*) FILTER (seconds > 120) AS over_fixed
FROM timed JOIN hours USING (city, ingest_hour) JOIN allowances USING (city, step)
GROUP BY ALL
