WITH
stored AS (FROM raw_orders UNION ALL SELECT ${order_columns} FROM (${decoded_messages})),
records AS (${landing_winners})
SELECT
    event_ts::DATE AS event_date, city, count(*) AS order_count, count(*) FILTER (is_late) AS late_count,
    sum(amount) AS revenue, avg(${latency_micros}) / 60e6 AS avg_latency_min
FROM (${merged_orders})
GROUP BY ALL
