SELECT id, uid, hostname, site_name, category, cloud_category, cloud_type, os_name, os_type,
       os_build, eol_date, eol_date IS NULL OR eol_date <= DATE '2025-07-01' AS is_eol,
       os_is_lts, is_server, os_release_edition, release_info, last_reboot,
       no_reboot_last_30_days, offline_last_30_days, no_audit_last_30_days, online,
       adjusted_last_seen, last_audit_date, creation_date, local_timezone, web_remote_url,
       patches_approved_pending, patches_installed, patch_status, patch_status_percentage
FROM paged_devices
LEFT JOIN stage_os_lifecycle
    USING (os_build, is_server, release_info, os_release_edition, os_is_lts)
