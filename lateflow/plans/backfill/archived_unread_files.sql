WITH cleanups AS (FROM backfill_runs QUALIFY run_id = min(run_id) OVER (PARTITION BY finished_ts))
SELECT file_path, run_id, finished_ts AS archived_ts, if(outcome = 'success', 'arrived_mid_run', 'failed_run') AS cause
FROM (${landing_objects}) ASOF JOIN cleanups c ON modified_ts <= finished_ts
WHERE is_input
    AND NOT EXISTS (FROM backfill_runs r WHERE r.outcome = 'success' AND r.started_ts BETWEEN modified_ts AND c.finished_ts)
