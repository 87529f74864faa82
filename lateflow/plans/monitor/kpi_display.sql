WITH orders AS (FROM raw_orders),
revenue AS (
    SELECT coalesce(sum(amount::DECIMAL(36, 2)), 0) AS total,
        if(abs(total) % 2 = 0.5, trunc(total), round(total))::HUGEINT AS half_to_even
    FROM orders
)
SELECT
    format('{:,}', total_orders) AS total_orders_text,
    format('{:,}', late_count) AS late_count_text,
    late_pct::DECIMAL(18, 1)::VARCHAR || '%' AS late_pct_text,
    avg_latency_min::DECIMAL(18, 1)::VARCHAR AS avg_latency_text,
    (SELECT '₹' || format('{:,}', half_to_even) FROM revenue) AS revenue_text
FROM (${headline_figures})
