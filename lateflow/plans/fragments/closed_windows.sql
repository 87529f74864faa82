-- The windowed aggregate of "counted", for the windows that the newest event of "messages" has closed.
SELECT ${window_bounds}, city, product, ${order_measures}
FROM counted
WHERE window_end <= (SELECT max(event_ts) FROM messages) - INTERVAL 2 MINUTE
GROUP BY ALL
