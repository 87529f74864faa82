-- The landed records that count when the whole folder is merged at once.
SELECT * FROM (${landing_records})
QUALIFY order_id IS NULL
    OR row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC NULLS LAST, file_path DESC, record_no DESC) = 1
