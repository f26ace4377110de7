WITH editions AS (
    SELECT c.* REPLACE (
        coalesce(e.edition, c.os_release_edition) AS os_release_edition,
        c.cycle || coalesce(e.suffix, '') AS cycle
    )
    FROM parsed_cycles c
    LEFT JOIN (
        VALUES ('Standard', 'Workstation', '-w'),
               ('Standard', 'Enterprise', '-e'),
               ('Standard', 'Standard', '-s')
    ) e(listed_as, edition, suffix) ON e.listed_as = c.os_release_edition
),
channels AS (
    SELECT * REPLACE (if(is_server AND os_is_lts, false, os_is_lts) AS os_is_lts) FROM editions
    UNION ALL
    SELECT * REPLACE (cycle || '-ltsc' AS cycle) FROM editions WHERE is_server AND os_is_lts
)
SELECT is_server, item_no, os_release_edition, os_is_lts, cycle, release_date, eol_date, os_build,
       link, service_pack, release_info
FROM channels
