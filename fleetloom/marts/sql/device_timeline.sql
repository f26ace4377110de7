WITH entries AS (
    SELECT d.uid, d.site_uid, activity_date AS occurred_at, 'activity' AS kind, e.id AS entry_id,
           e.category AS label
    FROM newest_events e JOIN newest_devices d ON d.id = e.device_id
    UNION ALL
    SELECT uid, d.site_uid, raised_at, 'alert_raised', alert_uid, priority
    FROM newest_alerts JOIN newest_devices d ON uid = device_uid
    UNION ALL
    SELECT uid, d.site_uid, if(resolved_at > raised_at, resolved_at, raised_at), 'alert_resolved',
           alert_uid, priority
    FROM newest_alerts JOIN newest_devices d ON uid = device_uid
    WHERE resolved
)
SELECT uid, row_number() OVER so_far AS seq, site_uid, occurred_at, kind, entry_id, label,
       count(*) FILTER (kind = 'alert_raised') OVER so_far
       - count(*) FILTER (kind = 'alert_resolved') OVER so_far AS open_alerts,
       last_value(if(kind = 'activity' AND label = 'patch', entry_id, NULL) IGNORE NULLS)
           OVER so_far AS last_patch_id
FROM entries
WHERE occurred_at IS NOT NULL
WINDOW so_far AS (PARTITION BY uid ORDER BY occurred_at, kind, entry_id)
