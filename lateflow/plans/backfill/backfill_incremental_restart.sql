WITH records AS (
    SELECT *, modified_ts::DATE AS turn FROM (${landing_records})
    QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY turn, order_id ORDER BY ingest_ts DESC NULLS LAST, file_path DESC, record_no DESC) = 1
)
SELECT ${order_columns}, ${whole_second_latency} AS latency_minutes FROM (${merged_in_turn})
