WITH stored AS (FROM raw_orders), records AS (${landing_winners})
SELECT ${order_columns}, ${whole_second_latency} AS latency_minutes FROM (${merged_orders})
