-- The table "stored" after merging "records", which has at most one row per order id.
SELECT s.order_id, s.customer_id, s.product, r.amount, s.city, r.status, s.event_time, r.ingest_time, r.is_late,
    s.event_ts, r.ingest_ts, 'updated' AS merge_action
FROM stored s JOIN records r USING (order_id)
UNION ALL
SELECT ${order_columns}, 'kept' FROM stored ANTI JOIN records USING (order_id)
UNION ALL
SELECT ${order_columns}, 'inserted' FROM records ANTI JOIN stored USING (order_id)
