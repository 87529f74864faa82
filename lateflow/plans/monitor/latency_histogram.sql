WITH binned AS (${binned_latencies}),
bins AS (SELECT low, high, unnest(range(if(low = high, 1, 30)))::INT AS bin_no FROM (SELECT DISTINCT low, high FROM binned))
SELECT
    bin_no,
    (30 * low + bin_no * (high - low)) / (30 * 60e6) AS bin_start_min,
    (30 * low + (bin_no + 1) * (high - low)) / (30 * 60e6) AS bin_end_min,
    (SELECT count(*) FROM binned WHERE binned.bin_no = bins.bin_no) AS order_count,
    30 * (low - 120000000) + bin_no * (high - low) >= 0 AS past_watermark
FROM bins
