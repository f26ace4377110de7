SELECT e.id, activity_date, device_uid, success, d.pulled_at AS snapshot_at, site_uid,
       operating_system, reboot_required, patches_approved_pending
FROM newest_events e
LEFT JOIN archived_devices d ON d.uid = e.device_uid AND d.pulled_at <= e.activity_date
WHERE e.category = 'patch'
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY d.pulled_at DESC) = 1
