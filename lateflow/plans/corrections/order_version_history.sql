WITH observations AS (
    FROM (FROM raw_orders UNION ALL BY NAME FROM late_orders)
    WHERE order_id IS NOT NULL AND ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, ingest_ts ORDER BY amount DESC NULLS LAST, status DESC NULLS LAST) = 1
),
changes AS (
    FROM observations
    QUALIFY (amount, status) IS DISTINCT FROM lag((amount, status)) OVER (PARTITION BY order_id ORDER BY ingest_ts)
)
SELECT order_id, (row_number() OVER versions)::INT AS version_no, amount, status, ingest_ts AS valid_from,
    lead(ingest_ts) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY order_id ORDER BY ingest_ts)
