SELECT ${window_bounds}, city, product, ${order_measures}
FROM raw_orders
WHERE event_ts IS NOT NULL
GROUP BY ALL
