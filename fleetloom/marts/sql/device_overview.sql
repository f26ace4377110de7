SELECT uid, site_uid, hostname, os_type, patch_status_percentage, e.*, a.*
FROM newest_devices d,
LATERAL (
    SELECT count(*) FILTER (e.category = 'patch') AS patch_events,
           count(*) FILTER (e.category = 'patch' AND NOT success) AS patch_failures,
           count(*) FILTER (e.category = 'job') AS job_events,
           count(*) FILTER (e.category = 'remote') AS remote_events,
           max(activity_date) AS last_activity_at
    FROM newest_events e
    WHERE e.device_id = d.id
) e,
LATERAL (
    SELECT count(*) AS alerts, count(*) FILTER (feed = 'open') AS open_alerts,
           max(raised_at) AS last_alert_at
    FROM newest_alerts a
    WHERE a.device_uid = d.uid
) a
