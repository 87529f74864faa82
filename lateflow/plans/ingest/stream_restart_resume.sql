SELECT message_id, order_id, amount, event_ts
FROM (${decoded_messages})
WHERE broker_ts::DATE > (SELECT min(broker_ts)::DATE FROM order_messages)
