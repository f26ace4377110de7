WITH waiting AS (
    SELECT uid, pulled_at, site_uid,
           (SELECT min(later.pulled_at)
            FROM device_snapshots later
            WHERE later.uid = d.uid AND later.pulled_at > d.pulled_at
              AND later.reboot_required IS NOT TRUE) AS cleared_at
    FROM archived_devices d
    WHERE reboot_required
)
SELECT uid, min(pulled_at) AS started_at, max(pulled_at) AS last_pending_at, count(*) AS pulls,
       cleared_at, arg_max(site_uid, pulled_at) AS site_uid
FROM waiting
GROUP BY uid, cleared_at
HAVING count(*) >= 2
