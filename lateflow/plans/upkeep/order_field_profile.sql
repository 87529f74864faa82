WITH
fields AS (SELECT column_name AS field_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE raw_orders)),
one_zero AS (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM raw_orders),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM one_zero) ON COLUMNS(*) INTO NAME field_name VALUE cell)
SELECT
    field_name,
    (SELECT count(*) FROM raw_orders) AS total_rows,
    (SELECT count(*) FROM raw_orders) - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_rows,
    (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
