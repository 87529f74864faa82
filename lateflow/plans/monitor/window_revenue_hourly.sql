SELECT
    date_trunc('hour', event_ts) AS window_start,
    date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
    city, product, ${order_measures}
FROM raw_orders
WHERE event_ts IS NOT NULL
GROUP BY ALL
