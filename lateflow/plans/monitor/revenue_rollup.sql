SELECT
    CASE grouping(event_date, city, product) WHEN 0 THEN 'product' WHEN 1 THEN 'city' WHEN 3 THEN 'day' ELSE 'total' END
        AS level_name,
    event_date, city, product, ${order_measures}, count(DISTINCT window_start) AS active_windows
FROM (SELECT *, event_ts::DATE AS event_date, ${window_bounds} FROM raw_orders WHERE event_ts IS NOT NULL)
GROUP BY ROLLUP (event_date, city, product)
HAVING count(*) > 0
