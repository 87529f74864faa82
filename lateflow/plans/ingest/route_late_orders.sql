SELECT
    unnest(if(is_late, ['topic', 'landing'], ['topic'])) AS destination,
    order_id, customer_id, product, amount, city, status, event_time, ingest_time, is_late
FROM (${decoded_messages})
WHERE is_object
