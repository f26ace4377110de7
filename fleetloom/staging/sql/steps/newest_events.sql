SELECT *
FROM parsed_activity
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) = 1
