WITH suspects AS (SELECT run_id FROM backfill_runs WHERE attempts > 1),
records AS (
    SELECT *, run_id AS turn FROM late_orders ANTI JOIN suspects USING (run_id)
    QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY run_id, order_id ORDER BY ingest_ts DESC NULLS LAST, record_id DESC) = 1
)
SELECT ${order_columns},
    coalesce(order_id IN (SELECT order_id FROM late_orders SEMI JOIN suspects USING (run_id)), false) AS affected
FROM (${merged_in_turn})
