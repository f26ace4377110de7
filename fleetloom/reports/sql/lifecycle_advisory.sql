WITH dates AS (
    SELECT list_name, list_rank, release_name,
           if(list_name = 'eol', support_date, release_date) AS told
    FROM lifecycle_build_picks
    UNION ALL
    SELECT 'start', 1, NULL, DATE '2025-07-01' + 7
),
spoken AS (
    SELECT list_name, release_name,
           strftime(told, '%B %-d')
           || CASE WHEN day(told) IN (1, 21, 31) THEN 'st'
                   WHEN day(told) IN (2, 22) THEN 'nd'
                   WHEN day(told) IN (3, 23) THEN 'rd'
                   ELSE 'th' END
           || strftime(told, ', %Y') AS date_text
    FROM dates
    QUALIFY list_rank = min(list_rank) OVER (PARTITION BY list_name)
)
SELECT 'Windows ' || string_agg(os_number, ' and ' ORDER BY list_name, list_rank) AS os_phrase,
       if(count(*) = 2, 's', '') AS plural,
       (SELECT release_name FROM spoken WHERE list_name = 'newest') AS newest_version,
       (SELECT date_text FROM spoken WHERE list_name = 'newest') AS newest_date_text,
       (SELECT release_name FROM spoken WHERE list_name = 'eol') AS ended_version,
       (SELECT date_text FROM spoken WHERE list_name = 'eol') AS ended_date_text,
       (SELECT date_text FROM spoken WHERE list_name = 'start') AS start_date_text
FROM lifecycle_build_picks
HAVING count(*) IN (1, 2)
