WITH ${staged_merge}
SELECT
    if(s.order_id IS NULL, 'insert', 'update') AS change_type, r.record_id, r.order_id,
    if(s.order_id IS NULL, r.event_ts, s.event_ts) AS event_ts,
    s.amount AS old_amount, r.amount AS new_amount, s.status AS old_status, r.status AS new_status,
    s.ingest_ts AS old_ingest_ts, r.ingest_ts AS new_ingest_ts, s.is_late AS old_is_late, r.is_late AS new_is_late
FROM records r LEFT JOIN stored s ON s.order_id = r.order_id
WHERE s.order_id IS NULL
    OR (s.amount, s.status, s.ingest_time, s.ingest_ts, s.is_late)
        IS DISTINCT FROM (r.amount, r.status, r.ingest_time, r.ingest_ts, r.is_late)
