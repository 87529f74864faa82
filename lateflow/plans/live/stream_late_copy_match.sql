SELECT
    message_id, file_path, record_no, order_id, (epoch_us(modified_ts) - epoch_us(broker_ts)) / 1e6 AS gap_seconds,
    m.amount IS NOT DISTINCT FROM r.amount AS same_amount
FROM (${decoded_messages}) m JOIN (${landing_records}) r USING (order_id)
WHERE m.is_late AND abs(gap_seconds) <= 600
