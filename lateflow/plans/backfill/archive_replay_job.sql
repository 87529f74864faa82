-- Without their slashes the archive's paths pass for those of waiting files, which the shared fragment reads.
WITH archive AS (
    SELECT hex(file_path) || '.json' AS file_path, modified_ts, content FROM landing_files
    WHERE file_path LIKE 'archived/%' AND file_path LIKE '%.json'
),
records AS (
    FROM (
        WITH landing_files AS (FROM archive)
        SELECT ${order_columns}, record_no, decode(unhex(file_path[:-6])) AS source FROM (${landing_records})
    )
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC NULLS LAST, source DESC, record_no DESC) = 1
),
paired AS (
    SELECT s.*, r AS record, coalesce(coalesce(s.ingest_ts, '-infinity') < r.ingest_ts, false) AS is_earlier
    FROM raw_orders s LEFT JOIN records r ON s.order_id = r.order_id
)
SELECT order_id, customer_id, product, record.amount, city, record.status, event_time, record.ingest_time,
    record.is_late, event_ts, record.ingest_ts, 'updated' AS replay_action, record.source AS file_path
FROM paired WHERE is_earlier
UNION ALL
SELECT ${order_columns}, 'kept', NULL FROM paired WHERE NOT is_earlier
UNION ALL
SELECT ${order_columns}, 'inserted', source FROM records ANTI JOIN raw_orders USING (order_id)
