WITH observations AS (
    SELECT *, (min(event_ts) OVER (PARTITION BY order_id))::DATE AS event_date
    FROM (FROM raw_orders UNION ALL BY NAME FROM late_orders)
    WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND ingest_ts IS NOT NULL
),
known AS (
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_days FROM observations)
    WHERE ingest_ts < event_date + to_days(lag_days + 1)
    QUALIFY row_number() OVER (PARTITION BY order_id, lag_days ORDER BY ingest_ts DESC, amount DESC NULLS LAST) = 1
)
SELECT event_date, lag_days, count(*) AS known_orders, sum(amount) AS known_revenue FROM known GROUP BY ALL
