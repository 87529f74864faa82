WITH ${staged_merge}
SELECT ${order_columns}, ${whole_second_latency} AS latency_minutes, merge_action FROM merged
