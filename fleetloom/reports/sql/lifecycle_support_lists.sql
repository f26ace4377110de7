WITH listed AS (
    (SELECT 'eol' AS list_name, support_date AS ranked_by, *
     FROM parsed_cycles
     WHERE NOT is_server AND support_date < DATE '2025-07-01'
     ORDER BY item_no LIMIT 10)
    UNION ALL
    (SELECT 'newest', release_date, *
     FROM parsed_cycles
     WHERE NOT is_server AND support_date > DATE '2025-07-01'
     ORDER BY item_no LIMIT 10)
)
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY ranked_by DESC NULLS LAST, item_no))::INT
           AS list_rank,
       item_no, cycle, os_build, release_date, support_date
FROM listed
