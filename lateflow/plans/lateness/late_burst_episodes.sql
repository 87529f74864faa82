WITH bad_slots AS (
    SELECT city, time_bucket(INTERVAL 10 MINUTE, event_ts) AS slot, count(*) AS orders,
        count(*) FILTER (ingest_ts > event_ts + INTERVAL 2 MINUTE) AS late, max(${latency_micros}) / 60e6 AS worst
    FROM raw_orders
    WHERE city IS NOT NULL AND event_ts IS NOT NULL AND ingest_ts IS NOT NULL
    GROUP BY ALL
    HAVING orders >= 2 AND late > orders / 2
),
marked AS (
    SELECT *, lag(slot) OVER (PARTITION BY city ORDER BY slot) IS DISTINCT FROM slot - INTERVAL 10 MINUTE AS begins
    FROM bad_slots
)
SELECT
    city, episode_start, max(slot) + INTERVAL 10 MINUTE AS episode_end, count(*) AS slot_count,
    sum(orders)::BIGINT AS order_count, sum(late)::BIGINT AS late_count, max(worst) AS max_latency_min
FROM (SELECT *, max(slot) FILTER (begins) OVER (PARTITION BY city ORDER BY slot) AS episode_start FROM marked)
GROUP BY city, episode_start
