SELECT 'current' AS layout, ${order_columns}, NULL::VARCHAR AS channel FROM raw_orders
UNION ALL BY NAME
SELECT 'legacy' AS layout, * REPLACE (customer_id::VARCHAR AS customer_id), ${order_times} FROM legacy_orders
