WITH messages AS (SELECT *, time_bucket(INTERVAL 12 HOUR, broker_ts) AS delivery FROM (${decoded_messages}))
SELECT
    delivery_start, count(*) AS total_orders, count(*) FILTER (is_late) AS late_count,
    100 * late_count / total_orders AS late_pct, avg(${latency_micros}) / 60e6 AS avg_latency_min,
    coalesce(sum(amount), 0) AS total_revenue
FROM (SELECT DISTINCT delivery AS delivery_start FROM messages) JOIN messages ON delivery <= delivery_start
GROUP BY delivery_start
