WITH orders AS (SELECT *, false AS is_late, ${order_times} FROM legacy_orders)
SELECT *, (SELECT max(event_ts) FROM orders) AS newest_event_ts, 'city,latency,recent' AS panels
FROM (${headline_figures})
