WITH clocked AS (${delivered_messages})
SELECT message_id, order_id, city, product, amount, is_late, event_ts,
    time_bucket(INTERVAL 2 MINUTE, event_ts) + INTERVAL 2 MINUTE AS window_end,
    date_trunc('millisecond', watermark) AS watermark_ts
FROM clocked
WHERE window_end <= watermark
