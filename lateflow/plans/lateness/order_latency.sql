SELECT
    order_id, event_ts, ingest_ts, is_late,
    ${whole_second_latency} AS latency_minutes,
    ${latency_micros} / 60e6 AS latency_min,
    event_ts < ingest_ts - INTERVAL 2 MINUTE AS measured_late
FROM raw_orders
