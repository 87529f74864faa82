-- Common table expressions for merging all of late_orders into raw_orders at once.
stored AS (FROM raw_orders),
records AS (
    FROM late_orders
    QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC NULLS LAST, record_id DESC) = 1
),
merged AS (${merged_orders})
