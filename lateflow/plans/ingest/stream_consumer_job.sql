WITH messages AS (${decoded_messages}),
counted AS (FROM messages),
raw AS (SELECT date_trunc('hour', event_ts) AS event_hour, count(*) AS raw_rows, sum(amount) AS raw_revenue FROM messages GROUP BY ALL),
windows AS (
    SELECT date_trunc('hour', window_start) AS event_hour, count(*) AS groups, sum(order_count)::BIGINT AS orders,
        sum(late_order_count)::BIGINT AS late, sum(total_revenue) AS agg_revenue
    FROM (${closed_windows})
    GROUP BY ALL
)
SELECT raw.*, coalesce(groups, 0) AS agg_rows, coalesce(orders, 0) AS agg_orders, coalesce(late, 0) AS agg_late_count, agg_revenue
FROM raw LEFT JOIN windows USING (event_hour)
