SELECT ${window_bounds}, city, product, ${order_measures},
    count(DISTINCT time_bucket(INTERVAL 12 HOUR, broker_ts)) AS revisions
FROM (${decoded_messages})
WHERE event_ts IS NOT NULL
GROUP BY ALL
