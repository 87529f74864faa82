SELECT if(is_late, 'Late', 'Normal') AS order_type, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share
FROM raw_orders
WHERE is_late IS NOT NULL
GROUP BY is_late
