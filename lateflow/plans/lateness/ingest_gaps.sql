WITH gaps AS (
    SELECT city, lag(ingest_ts) OVER (PARTITION BY city ORDER BY ingest_ts) AS gap_start, ingest_ts AS gap_end
    FROM (SELECT DISTINCT city, ingest_ts FROM raw_orders WHERE city IS NOT NULL AND ingest_ts IS NOT NULL)
),
longest AS (
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY gap_end - gap_start DESC, gap_start)::INT AS gap_rank,
        gap_start, gap_end
    FROM gaps
    WHERE gap_start IS NOT NULL
    QUALIFY gap_rank <= 3
)
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes,
    (
        SELECT count(*) FROM raw_orders o
        WHERE o.city = longest.city AND event_ts > gap_start AND event_ts < gap_end AND ingest_ts >= gap_end
    ) AS held_orders
FROM longest
