WITH lags AS (
    SELECT partition_no, broker_ts,
        epoch_us(max(event_ts) OVER (PARTITION BY partition_no ORDER BY broker_ts, message_id)) - epoch_us(event_ts) AS lag
    FROM (${decoded_messages})
    WHERE event_ts IS NOT NULL
)
SELECT
    partition_no, broker_ts::DATE AS broker_date, count(*) AS message_count,
    count(*) FILTER (lag > 0) AS out_of_order, count(*) FILTER (lag > 120e6) AS beyond_watermark,
    max(lag) / 1e6 AS max_lag_seconds
FROM lags
GROUP BY ALL
