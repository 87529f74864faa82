SELECT
    order_id, count(*) AS row_count, count(DISTINCT (${order_columns})) AS distinct_rows,
    if(distinct_rows = 1, 'redelivery', 'conflict') AS kind,
    min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts, min(amount) AS min_amount, max(amount) AS max_amount
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING row_count >= 2
