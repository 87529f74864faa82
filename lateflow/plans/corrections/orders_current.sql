WITH records AS (
    SELECT *, run_id AS turn FROM late_orders
    QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY run_id, order_id ORDER BY ingest_ts DESC NULLS LAST, record_id DESC) = 1
)
SELECT ${order_columns}, ${whole_second_latency} AS latency_minutes, turn AS last_run_id FROM (${merged_in_turn})
