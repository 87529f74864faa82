SELECT
    modified_ts::DATE AS landed_date,
    CASE
        WHEN contains(file_path, '/') THEN 'subfolder'
        WHEN NOT is_input THEN 'other_suffix'
        WHEN objects IS NULL THEN 'unreadable'
        WHEN len(objects) = 0 THEN 'empty'
        ELSE 'ready'
    END AS kind,
    count(*) AS file_count,
    coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes,
    coalesce(sum(len(objects)), 0)::BIGINT AS record_count,
    min(modified_ts) AS oldest_ts
FROM (${landing_objects})
GROUP BY ALL
