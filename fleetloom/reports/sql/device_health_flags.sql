SELECT uid, pulled_at, hostname, cloud_category, cloud_type, is_server, antivirus_status,
       patch_status, adjusted_last_seen, no_audit_last_30_days, offline_last_30_days,
       no_reboot_last_30_days, patch_status_percentage
FROM archived_devices
