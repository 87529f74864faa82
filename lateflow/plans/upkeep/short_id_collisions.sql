SELECT
    short_id, count(DISTINCT order_id) AS distinct_orders, count(DISTINCT order_id) FILTER (is_late) AS late_count,
    min(order_id) AS first_order_id, max(order_id) AS last_order_id,
    'late_order_' || short_id || '.json' AS file_name, late_count >= 2 AS overwrite_risk
FROM (SELECT *, left(order_id, 8) AS short_id FROM raw_orders WHERE order_id IS NOT NULL)
GROUP BY short_id
HAVING distinct_orders >= 2
