SELECT
    event_date, city, order_count,
    minutes[(50 * order_count + 99) // 100] AS p50_min,
    minutes[(95 * order_count + 99) // 100] AS p95_min,
    minutes[(99 * order_count + 99) // 100] AS p99_min,
    minutes[order_count] AS max_min,
    within_share
FROM (
    SELECT event_ts::DATE AS event_date, city, count(*) AS order_count, list_sort(list(latency)) AS minutes,
        avg((latency <= 2)::INT) AS within_share
    FROM (SELECT *, ${latency_micros} / 60e6 AS latency FROM raw_orders)
    WHERE latency IS NOT NULL
    GROUP BY ALL
)
