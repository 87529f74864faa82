WITH objects AS (
    SELECT 'topic' AS origin, broker_ts AS seen, names, members FROM (${decoded_messages})
    UNION ALL
    SELECT 'landing', modified_ts, names, members FROM (${landing_records})
),
fields AS (SELECT *, unnest(list_distinct(names)) AS field_name FROM objects),
typed AS (SELECT *, lower(coalesce(json_type(members[list_position(names, field_name)]), 'NULL')) AS kind FROM fields)
SELECT
    origin, field_name,
    CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN kind = 'varchar' THEN 'string' ELSE kind END
        AS json_type,
    count(*) AS object_count, min(seen) AS first_seen, max(seen) AS last_seen,
    field_name IN ('order_id', 'customer_id', 'product', 'amount', 'city', 'status', 'event_time', 'ingest_time', 'is_late')
        AS in_schema
FROM typed
GROUP BY ALL
