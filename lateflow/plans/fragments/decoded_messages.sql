-- Every topic message with its order fields and timestamps.
SELECT *, ${order_times}
FROM (SELECT *, ${order_fields} FROM (SELECT *, try(decode(payload)) AS body FROM order_messages))
