WITH orders AS (SELECT * EXCLUDE (event_ts, ingest_ts) FROM (SELECT ${order_columns} FROM (${decoded_messages})))
SELECT DISTINCT * FROM orders WHERE order_id IS NOT NULL
UNION ALL
SELECT * FROM orders WHERE order_id IS NULL
