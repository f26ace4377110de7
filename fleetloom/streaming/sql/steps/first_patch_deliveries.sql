SELECT *
FROM parsed_activity
WHERE category = 'patch' AND on_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at) = 1
