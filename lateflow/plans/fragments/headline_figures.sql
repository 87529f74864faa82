-- The monitor's headline figures of the table "orders". Tenths are rounded as whole numbers, halves to even.
SELECT
    count(*) AS total_orders,
    count(*) FILTER (is_late) AS late_count,
    round_even(1000 * late_count / greatest(total_orders, 1), 0) / 10 AS late_pct,
    round_even(avg(${latency_micros}) / 6e6, 0) / 10 AS avg_latency_min,
    coalesce(sum(amount), 0) AS total_revenue
FROM orders
