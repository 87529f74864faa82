WITH orders AS (FROM raw_orders)
SELECT
    'kpi' AS panel,
    unnest(['total_orders', 'late_count', 'late_pct', 'avg_latency', 'total_revenue']) AS label,
    unnest([total_orders, late_count, late_pct, avg_latency_min, total_revenue]) AS figure
FROM (${headline_figures})
WHERE total_orders > 0
UNION ALL
SELECT 'city', city, count(*) FROM orders WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'flag', if(is_late, 'Late', 'Normal'), count(*) FROM orders WHERE is_late IS NOT NULL GROUP BY is_late
UNION ALL
SELECT 'latency', bin_no::VARCHAR, count(*) FROM (${binned_latencies}) GROUP BY bin_no
UNION ALL
SELECT 'recent', place::VARCHAR, amount
FROM (SELECT amount, row_number() OVER (ORDER BY event_ts DESC NULLS LAST, order_id, amount) AS place FROM orders)
WHERE place <= 20
