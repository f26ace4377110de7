WITH reported AS (
    SELECT pulled_at, uid AS site_uid, number_of_devices, page_id
    FROM stage_sites
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pulled_at, uid ORDER BY page_id, item_no) = 1
),
listed AS (
    SELECT pulled_at, site_uid, count(DISTINCT uid) AS devices FROM device_snapshots GROUP BY ALL
)
SELECT pulled_at, site_uid, number_of_devices AS reported_devices,
       coalesce(devices, 0) AS listed_devices, reported_devices - listed_devices AS difference,
       CASE WHEN page_id IS NULL THEN 'site_missing'
            WHEN difference IS NULL THEN 'not_reported'
            WHEN difference = 0 THEN 'match'
            ELSE 'mismatch' END AS status
FROM reported
FULL JOIN listed USING (pulled_at, site_uid)
WHERE pulled_at IN (SELECT pulled_at FROM site_pages)
  AND pulled_at IN (SELECT pulled_at FROM device_snapshots)
