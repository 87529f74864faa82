SELECT message_id, ${order_columns}, ${whole_second_latency} AS latency_minutes FROM (${decoded_messages})
