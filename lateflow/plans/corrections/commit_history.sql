WITH
ids AS (SELECT DISTINCT run_id, order_id FROM late_orders WHERE order_id IS NOT NULL),
inserts AS (
    SELECT order_id, min(run_id) AS run_id FROM ids ANTI JOIN raw_orders USING (order_id) GROUP BY order_id
    UNION ALL
    SELECT order_id, run_id FROM late_orders WHERE order_id IS NULL
),
table_rows AS (SELECT order_id, NULL AS run_id FROM raw_orders UNION ALL FROM inserts),
updates AS (
    SELECT ids.run_id FROM ids JOIN table_rows t ON t.order_id = ids.order_id AND coalesce(t.run_id < ids.run_id, true)
),
commits AS (
    SELECT 0::BIGINT AS version, NULL::BIGINT AS run_id, 'WRITE' AS operation, 0::BIGINT AS rows_updated, count(*) AS rows_inserted
    FROM raw_orders
    UNION ALL
    SELECT row_number() OVER (ORDER BY run_id), run_id, 'MERGE',
        (SELECT count(*) FROM updates WHERE updates.run_id = runs.run_id),
        (SELECT count(*) FROM inserts WHERE inserts.run_id = runs.run_id)
    FROM (SELECT DISTINCT run_id FROM late_orders) runs
)
SELECT version, run_id, finished_ts AS commit_ts, operation, rows_updated, rows_inserted,
    (sum(rows_inserted) OVER (ORDER BY version))::BIGINT AS table_rows
FROM commits LEFT JOIN backfill_runs USING (run_id)
ORDER BY version DESC
LIMIT 5
