SELECT
    row_number() OVER (
        ORDER BY event_ts DESC NULLS LAST, order_id, customer_id, product, amount, city, status, ingest_ts, is_late
    )::INT AS row_no,
    order_id, customer_id, product, amount, city, status, event_ts, ${latency_micros} / 60e6 AS latency_min, is_late
FROM raw_orders
QUALIFY row_no <= 20
