SELECT page_id, item_no, pulled_at, uid, site_uid, hostname, is_server, os_type, os_build,
       os_release_edition, release_info, adjusted_last_seen, offline_last_30_days, patch_status,
       patch_status_percentage
FROM paged_devices
