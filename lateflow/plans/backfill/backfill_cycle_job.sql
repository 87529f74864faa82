SELECT
    file_path, is_input AS archived, count(record_no) AS record_count,
    count(*) FILTER (is_stored) AS matched_records,
    count(order_id) FILTER (NOT is_stored) AS new_records,
    count(record_no) FILTER (order_id IS NULL) AS keyless_records
FROM (${landing_objects})
LEFT JOIN (
    SELECT *, EXISTS (FROM raw_orders s WHERE s.order_id = r.order_id) AS is_stored FROM (${landing_records}) r
) USING (file_path)
GROUP BY ALL
