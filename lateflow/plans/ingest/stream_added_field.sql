SELECT
    message_id, order_id, amount, event_ts,
    CASE WHEN broker_ts::DATE = (SELECT max(broker_ts)::DATE FROM order_messages)
        THEN members[list_position(names, 'channel')] ->> '$$' END AS channel
FROM (${decoded_messages})
