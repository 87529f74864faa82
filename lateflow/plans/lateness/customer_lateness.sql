SELECT
    customer_id,
    count(*) AS order_rows,
    count(DISTINCT order_id) AS distinct_orders,
    count(*) FILTER (is_late) AS late_rows,
    late_rows / order_rows AS late_share,
    sum(amount) AS revenue,
    list_sort(list(latency) FILTER (latency IS NOT NULL))[(count(latency) + 1) // 2] AS median_latency_min,
    max(event_ts) AS last_event_ts
FROM (SELECT *, ${latency_micros} / 60e6 AS latency FROM raw_orders)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
