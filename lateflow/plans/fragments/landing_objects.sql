-- Every file of the landing folder, with the JSON objects in it if it is a readable input file.
SELECT
    *,
    file_path LIKE '%.json' AND file_path NOT LIKE '%/%' AS is_input,
    CASE WHEN is_input AND json_valid(content) THEN
        CASE json_type(content)
            WHEN 'OBJECT' THEN [content::JSON]
            WHEN 'ARRAY' THEN list_filter(json_extract(content, '$$[*]'), lambda item: json_type(item) = 'OBJECT')
        END
    END AS objects
FROM landing_files
