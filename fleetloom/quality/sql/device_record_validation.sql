WITH judged AS (
    SELECT uid, pulled_at, site_uid, [
        if(copies > 1, 'repeated', NULL),
        if(coalesce(lower(trim(raw_hostname, ' ')), '') IN ('', 'null'), 'no_hostname', NULL),
        if(os_build IS NULL, 'no_os_build', NULL),
        if(category IS NULL, 'no_category', NULL),
        if(patches_approved_pending >= 0 AND patches_installed >= 0, NULL, 'bad_patch_counts'),
        if(list_count([seen_ms, reboot_ms, audit_ms, creation_ms])
           > list_count([last_seen, last_reboot, last_audit_date, creation_date]),
           'bad_epoch', NULL)
    ] AS rules
    FROM archived_devices
    JOIN (SELECT uid, pulled_at, count(*) AS copies FROM device_snapshots GROUP BY ALL)
        USING (uid, pulled_at)
)
SELECT uid, pulled_at, unnest([rule FOR rule IN rules IF rule IS NOT NULL]) AS rule, site_uid
FROM judged
