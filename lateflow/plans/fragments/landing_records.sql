-- Every order in the landing folder's input files.
SELECT *, ${order_times}
FROM (
    SELECT *, ${order_fields}
    FROM (
        SELECT file_path, modified_ts, unnest(objects) AS body, generate_subscripts(objects, 1)::INT AS record_no
        FROM (${landing_objects})
    )
)
