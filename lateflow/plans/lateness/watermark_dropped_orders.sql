SELECT order_id, city, product, amount, is_late, event_ts, ingest_ts, window_end, clock - INTERVAL 2 MINUTE AS watermark_ts
FROM (${clocked_orders})
WHERE window_end <= watermark_ts
