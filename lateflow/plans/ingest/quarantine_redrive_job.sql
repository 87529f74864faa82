WITH quarantine AS (
    SELECT message_id, coalesce(
        CASE WHEN json_valid(body) THEN
            CASE json_type(body)
                WHEN 'OBJECT' THEN [body::JSON]
                WHEN 'ARRAY' THEN list_filter(json_extract(body, '$$[*]'), lambda item: json_type(item) = 'OBJECT')
            END
        END, []) AS objects
    FROM (${decoded_messages})
    WHERE order_id IS NULL OR amount IS NULL OR event_ts IS NULL OR ingest_ts IS NULL
),
records AS (
    SELECT message_id, unnest(objects) AS body, generate_subscripts(objects, 1)::INT AS record_no FROM quarantine
    UNION ALL
    SELECT message_id, NULL, 0 FROM quarantine WHERE len(objects) = 0
),
repaired AS (
    SELECT * REPLACE (
        coalesce(amount, try_cast(regexp_extract(amount_text, '^-?[0-9]+(\.[0-9]+)?$$') AS DOUBLE)) AS amount,
        coalesce(event_ts, epoch_ms(try_cast(regexp_extract(event_time, '^[0-9]{13}$$') AS BIGINT))) AS event_ts,
        coalesce(ingest_ts, epoch_ms(try_cast(regexp_extract(ingest_time, '^[0-9]{13}$$') AS BIGINT))) AS ingest_ts
    )
    FROM (
        SELECT *, ${order_times}, members[list_position(names, 'amount')] ->> '$$' AS amount_text
        FROM (SELECT *, ${order_fields} FROM records)
    )
)
SELECT message_id, record_no,
    CASE
        WHEN record_no = 0 THEN 'unreadable'
        WHEN order_id IS NULL OR amount IS NULL OR event_ts IS NULL OR ingest_ts IS NULL THEN 'unusable'
        ELSE 'recovered'
    END AS outcome,
    order_id, customer_id, product, amount, city, status, is_late, event_ts, ingest_ts
FROM repaired
