WITH applied AS (
    FROM late_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY ingest_ts DESC NULLS LAST, record_id DESC) = 1
)
FROM (
    SELECT record_id, run_id, order_id, ingest_ts,
        greatest(
            (SELECT max(ingest_ts) FROM raw_orders s WHERE s.order_id = a.order_id),
            (SELECT max(ingest_ts) FROM late_orders l WHERE l.order_id = a.order_id AND l.run_id < a.run_id)
        ) AS newest_known_ts,
        NOT EXISTS (FROM late_orders l WHERE l.order_id = a.order_id AND l.run_id > a.run_id) AS is_final
    FROM applied a
)
WHERE ingest_ts < newest_known_ts
