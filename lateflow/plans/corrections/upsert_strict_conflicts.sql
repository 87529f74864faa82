WITH repeated AS (
    SELECT run_id, order_id, count(*) AS record_count,
        count(DISTINCT (amount, status, ingest_time, ingest_ts, is_late)) AS distinct_versions,
        (SELECT count(*) FROM raw_orders s WHERE s.order_id = l.order_id) AS stored_rows,
        (SELECT min(run_id) FROM late_orders e WHERE e.order_id = l.order_id) AS first_run
    FROM late_orders l
    WHERE order_id IS NOT NULL
    GROUP BY run_id, order_id
    HAVING count(*) >= 2
)
SELECT * EXCLUDE (first_run), if(stored_rows > 0 OR first_run < run_id, 'ambiguous_update', 'double_insert') AS conflict
FROM repeated
