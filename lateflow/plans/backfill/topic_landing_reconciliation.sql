WITH
sent AS (SELECT order_id, count(*) FILTER (is_late) AS late, count(*) AS total FROM (${decoded_messages}) GROUP BY ALL),
landed AS (SELECT order_id, count(*) AS records FROM (${landing_records}) GROUP BY ALL),
stored AS (SELECT order_id, count(*) AS copies FROM raw_orders GROUP BY ALL)
SELECT
    order_id,
    coalesce(late, 0) AS late_messages,
    coalesce(total - late, 0) AS other_messages,
    coalesce(records, 0) AS landed_records,
    coalesce(copies, 0) AS stored_rows,
    CASE
        WHEN landed_records = 0 THEN 'not_landed'
        WHEN late_messages > 0 THEN 'copied'
        WHEN other_messages + stored_rows > 0 THEN 'known_order'
        ELSE 'landing_only'
    END AS finding
FROM sent FULL JOIN landed USING (order_id) LEFT JOIN stored USING (order_id)
WHERE order_id IS NOT NULL AND late_messages + landed_records > 0
