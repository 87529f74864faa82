WITH found AS (
    SELECT field_name, found_value, count(*) AS order_count, sum(amount) AS revenue
    FROM (UNPIVOT raw_orders ON city, product, status INTO NAME field_name VALUE found_value)
    GROUP BY ALL
)
SELECT *, (
    SELECT min(allowed_value) FROM allowed_values a
    WHERE a.field_name = found.field_name AND lower(trim(allowed_value, ' ')) = lower(trim(found_value, ' '))
) AS suggested_value
FROM found
WHERE NOT EXISTS (FROM allowed_values a WHERE a.field_name = found.field_name AND allowed_value = found_value)
