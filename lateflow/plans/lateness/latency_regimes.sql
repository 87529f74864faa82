WITH RECURSIVE
points AS (
    SELECT row_number() OVER () AS point, ${latency_micros} / 60e6 AS minutes, ln(1 + minutes) AS x
    FROM raw_orders
    WHERE ingest_ts >= event_ts
),
regimes (iteration, regime, centre, order_count, least_min, greatest_min) AS (
    SELECT 0, regime, ln(1 + minutes), 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE
    FROM (VALUES (1, 0.5), (2, 3), (3, 240)) AS starts (regime, minutes)
    UNION ALL
    SELECT iteration + 1, regime, coalesce(avg(x), centre), count(x), min(minutes), max(minutes)
    FROM regimes
    LEFT JOIN (
        SELECT x, minutes, min_by(regime, (abs(x - centre), regime)) AS regime
        FROM (SELECT *, unnest((SELECT list({'regime': regime, 'centre': centre}) FROM regimes), recursive := true) FROM points)
        GROUP BY point, x, minutes
    ) USING (regime)
    WHERE iteration < 10
    GROUP BY iteration, regime, centre
)
SELECT regime, exp(centre) - 1 AS centre_min, order_count, least_min, greatest_min FROM regimes WHERE iteration = 10
