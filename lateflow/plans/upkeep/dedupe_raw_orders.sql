SELECT ${order_columns}, if(order_id IS NULL, 1, count(*) OVER (PARTITION BY order_id)) AS copies
FROM raw_orders
QUALIFY order_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingest_ts DESC, customer_id DESC, product DESC, amount DESC, city DESC, status DESC, event_time DESC,
        ingest_time DESC, is_late DESC, event_ts DESC
)
