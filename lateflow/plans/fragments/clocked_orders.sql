-- Stored orders with both times, their window, and the greatest event time that arrived strictly earlier.
SELECT *, ${window_bounds},
    max(event_ts) OVER (ORDER BY ingest_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS clock
FROM raw_orders
WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL
