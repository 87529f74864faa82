-- The nine order fields of the JSON text in column body.
${json_members},
members[list_position(names, 'order_id')] ->> '$$' AS order_id,
members[list_position(names, 'customer_id')] ->> '$$' AS customer_id,
members[list_position(names, 'product')] ->> '$$' AS product,
try_cast(members[list_position(names, 'amount')]::VARCHAR AS DOUBLE) AS amount,
members[list_position(names, 'city')] ->> '$$' AS city,
members[list_position(names, 'status')] ->> '$$' AS status,
members[list_position(names, 'event_time')] ->> '$$' AS event_time,
members[list_position(names, 'ingest_time')] ->> '$$' AS ingest_time,
CASE members[list_position(names, 'is_late')]::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_late
