WITH orders AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) + INTERVAL 10 MINUTE, true) AS begins
    FROM (${decoded_messages})
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT customer_id, session_start, max(event_ts) + INTERVAL 10 MINUTE AS session_end, ${order_measures}
FROM (SELECT *, max(event_ts) FILTER (begins) OVER (PARTITION BY customer_id ORDER BY event_ts) AS session_start FROM orders)
GROUP BY customer_id, session_start
HAVING session_end <= (SELECT date_trunc('millisecond', max(event_ts)) FROM orders) - INTERVAL 2 MINUTE
