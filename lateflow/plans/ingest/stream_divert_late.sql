SELECT
    message_id, if(ingest_ts > event_ts + INTERVAL 2 MINUTE, 'landing', 'main') AS destination,
    order_id, amount, is_late, event_ts, ingest_ts
FROM (${decoded_messages})
