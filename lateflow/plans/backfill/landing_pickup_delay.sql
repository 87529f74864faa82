WITH pickups AS (
    FROM backfill_runs WHERE outcome = 'success' QUALIFY run_id = min(run_id) OVER (PARTITION BY started_ts)
)
SELECT
    file_path, modified_ts, run_id, (epoch_us(finished_ts) - epoch_us(modified_ts)) / 1e6 AS wait_seconds,
    (
        SELECT count(*) FROM backfill_runs r
        WHERE r.outcome IS DISTINCT FROM 'success' AND r.started_ts >= modified_ts AND coalesce(r.started_ts < p.started_ts, true)
    ) AS missed_runs
FROM (${landing_objects}) ASOF LEFT JOIN pickups p ON modified_ts <= started_ts
WHERE is_input
