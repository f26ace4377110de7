SELECT site_uid, count(*) AS devices,
       count(*) FILTER (is_server) AS servers,
       count(*) FILTER (online) AS online_devices,
       count(*) FILTER (reboot_required) AS reboot_required_devices,
       count(*) FILTER (raw_antivirus_status = 'RunningAndUpToDate') AS protected_devices,
       sum(no_audit_last_30_days)::BIGINT AS no_audit_devices,
       sum(offline_last_30_days)::BIGINT AS offline_devices,
       sum(no_reboot_last_30_days)::BIGINT AS no_reboot_devices,
       coalesce(sum(patches_approved_pending), 0)::BIGINT AS patches_pending,
       avg(patch_status_percentage) AS mean_patch_percentage
FROM newest_devices
WHERE deleted IS NOT TRUE
GROUP BY site_uid
