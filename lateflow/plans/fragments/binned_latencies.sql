-- Each stored latency with the range of all of them and its bin among 30.
SELECT low, high, least(30 * (latency - low) // greatest(high - low, 1), 29)::INT AS bin_no
FROM (
    SELECT latency, min(latency) OVER () AS low, max(latency) OVER () AS high
    FROM (SELECT ${latency_micros}::HUGEINT AS latency FROM raw_orders)
    WHERE latency IS NOT NULL
)
