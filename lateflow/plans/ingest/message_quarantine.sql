SELECT
    message_id,
    broker_ts,
    CASE
        WHEN NOT is_object THEN 'not_an_object'
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN event_ts IS NULL THEN 'bad_event_time'
        WHEN ingest_ts IS NULL THEN 'bad_ingest_time'
        WHEN amount IS NULL THEN 'bad_amount'
    END AS reason,
    order_id
FROM (${decoded_messages})
WHERE reason IS NOT NULL
