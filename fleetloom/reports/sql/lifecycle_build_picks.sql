WITH named AS (
    SELECT *, unnest(regexp_extract(
        cycle, '^(\d{2}),\sversion\s([\pL\pN_]{4})\s?([()EWLTSIoT]+)',
        ['os_number', 'release_name', 'edition']
    ))
    FROM lifecycle_support_lists
)
SELECT os_number, list_name, list_rank, release_name, edition, os_build, release_date, support_date
FROM named
WHERE edition IN ('(W)', '(E)(W)')
QUALIFY row_number() OVER (PARTITION BY os_number ORDER BY list_name != 'eol', list_rank) = 1
