-- raw_orders after merging "records" turn by turn. A turn has at most one record per order id.
WITH
last_records AS (FROM records QUALIFY turn = max(turn) OVER (PARTITION BY order_id)),
all_rows AS (
    SELECT ${order_columns}, NULL AS turn FROM raw_orders
    UNION ALL
    SELECT ${order_columns}, turn FROM records ANTI JOIN raw_orders USING (order_id)
    QUALIFY order_id IS NULL OR turn = min(turn) OVER (PARTITION BY order_id)
)
SELECT s.order_id, s.customer_id, s.product, r.amount, s.city, r.status, s.event_time, r.ingest_time, r.is_late,
    s.event_ts, r.ingest_ts, r.turn
FROM all_rows s JOIN last_records r USING (order_id)
UNION ALL
SELECT * FROM all_rows ANTI JOIN last_records USING (order_id)
