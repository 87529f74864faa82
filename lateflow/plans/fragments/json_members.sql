-- The top-level names and values of the JSON text in column body, last first; empty unless it is an object.
CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
CASE WHEN is_object THEN list_reverse(json_keys(body)) END AS names,
CASE WHEN is_object THEN list_reverse(json_extract(body, '$$.*')) END AS members
