sum(amount) AS total_revenue, count(*) AS order_count, count(*) FILTER (is_late) AS late_order_count
