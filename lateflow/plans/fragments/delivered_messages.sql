-- Every decoded message with the watermark that the half-day deliveries before its own have set.
SELECT *, max(event_ts) OVER (
    ORDER BY time_bucket(INTERVAL 12 HOUR, broker_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
) - INTERVAL 2 MINUTE AS watermark
FROM (${decoded_messages})
