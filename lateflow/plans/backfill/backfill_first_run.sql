SELECT ${order_columns}, ${whole_second_latency} AS latency_minutes FROM (${landing_winners})
