-- Each token is one field with the separator after it; counting line ends numbers the records.
WITH files AS (
    SELECT export_id, pulled_at, account_uid,
           regexp_extract_all(
               regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
               '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)'
           ) AS tokens
    FROM asset_exports
),
tokens AS (
    SELECT * EXCLUDE (tokens), generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM files
),
fields AS (
    SELECT *,
           regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY export_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM tokens
),
records AS (
    SELECT export_id, pulled_at, account_uid, record_no, list(field ORDER BY place) AS fields
    FROM fields
    GROUP BY ALL
)
SELECT *, first(fields) OVER (PARTITION BY export_id ORDER BY record_no) AS header
FROM records
QUALIFY record_no > 0 AND len(fields) = 17 AND header = [
    'uid', 'Name', 'Client', 'Serial', 'Type', 'Manufacturer', 'Model', 'User', 'AssignedTo',
    'Purchased', 'Expires', 'HasInitiative', 'RenewalAvailable', 'MemoryGb', 'Cost', 'Tags', 'Notes'
]
