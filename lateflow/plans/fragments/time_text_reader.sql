-- Time text as a UTC timestamp: date and time of day, minus any offset.
lambda text: try_cast(array_to_string(
        [regexp_extract(text, ${time_text_pattern}, 1), regexp_extract(text, ${time_text_pattern}, 2)], ''
    ) AS TIMESTAMP)
    - coalesce(try_cast(ltrim(regexp_extract(text, ${time_text_pattern}, 3), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
