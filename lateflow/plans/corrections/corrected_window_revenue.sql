WITH ${staged_merge}
SELECT ${window_bounds}, city, product, ${order_measures}
FROM merged
WHERE event_ts IS NOT NULL
GROUP BY ALL
