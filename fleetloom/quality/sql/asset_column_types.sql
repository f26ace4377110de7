WITH cells AS (SELECT unnest(header) AS column_name, unnest(fields) AS cell FROM asset_fields),
counts AS (
    SELECT column_name,
           count(*) FILTER (cell = '') AS empty_values,
           count(*) FILTER (cell != '') AS filled_values,
           count(*) FILTER (regexp_full_match(cell, '-?[0-9]+')) AS integer_values,
           count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS number_values,
           count(*) FILTER (lower(cell) IN ('true', 'false')) AS boolean_values,
           count($date(cell)) AS date_values
    FROM cells
    GROUP BY column_name
)
SELECT column_name,
       CASE filled_values WHEN 0 THEN 'string'
                          WHEN integer_values THEN 'integer'
                          WHEN number_values THEN 'number'
                          WHEN boolean_values THEN 'boolean'
                          WHEN date_values THEN 'date'
                          ELSE 'string' END AS inferred_type,
       * EXCLUDE (column_name)
FROM counts
