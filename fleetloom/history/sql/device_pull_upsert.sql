WITH target AS (
    SELECT uid, pulled_at, nullif(nullif(site_uid, ''), 'null') AS site_uid, hostname,
           nullif(nullif(operating_system, ''), 'null') AS operating_system,
           deleted, patches_installed
    FROM newest_devices
),
pulled AS (
    SELECT uid, pulled_at, site_uid, hostname, operating_system, deleted, patches_installed
    FROM paged_devices
    WHERE uid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY uid ORDER BY pulled_at DESC, page_id DESC, item_no DESC
    )
),
changes AS (
    SELECT uid,
           CASE WHEN t.pulled_at IS NULL THEN 'inserted'
                WHEN p.pulled_at IS NULL THEN 'absent'
                WHEN p.pulled_at <= t.pulled_at THEN 'outdated'
                WHEN (p.site_uid, p.hostname, p.operating_system, p.deleted, p.patches_installed)
                     IS DISTINCT FROM
                     (t.site_uid, t.hostname, t.operating_system, t.deleted, t.patches_installed)
                     THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM target t
    FULL JOIN pulled p USING (uid)
)
SELECT * FROM changes JOIN target USING (uid) WHERE change IN ('absent', 'outdated')
UNION ALL
SELECT * FROM changes JOIN pulled USING (uid) WHERE change NOT IN ('absent', 'outdated')
