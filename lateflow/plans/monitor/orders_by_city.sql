SELECT city, count(*) AS order_count FROM raw_orders WHERE city IS NOT NULL GROUP BY city
