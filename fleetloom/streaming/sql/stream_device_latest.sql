SELECT uid, pulled_at, site_uid, hostname, online, deleted, os_type, os_build, adjusted_last_seen,
       patch_status_percentage
FROM newest_devices
