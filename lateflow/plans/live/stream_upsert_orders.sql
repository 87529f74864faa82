WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, message_id) AS place,
        count(*) OVER (PARTITION BY order_id) AS message_count
    FROM (${decoded_messages})
)
SELECT order_id, f.customer_id, f.product, f.city, f.event_ts, l.amount, l.status, l.ingest_ts, l.is_late,
    l.message_id AS last_message_id, l.message_count
FROM numbered f JOIN numbered l USING (order_id)
WHERE f.place = 1 AND l.place = l.message_count
