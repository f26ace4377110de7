WITH records AS (
    SELECT DISTINCT uid, pulled_at,
           struct_pack(
               site_uid, hostname, operating_system, display_version,
               antivirus_status := antivirus.antivirus_status
           ) AS state
    FROM device_snapshots
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY uid ORDER BY pulled_at)
           - row_number() OVER (PARTITION BY uid, state ORDER BY pulled_at) AS island
    FROM records
),
versions AS (
    SELECT uid, state, island, min(pulled_at) AS valid_from, count(*) AS pulls
    FROM islands
    GROUP BY ALL
)
SELECT uid, (row_number() OVER in_order)::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to, pulls, unnest(state)
FROM versions
WINDOW in_order AS (PARTITION BY uid ORDER BY valid_from)
