time_bucket(INTERVAL 2 MINUTE, event_ts) AS window_start,
time_bucket(INTERVAL 2 MINUTE, event_ts) + INTERVAL 2 MINUTE AS window_end
