SELECT pulled_at, account_uid, os_type, count(*) AS devices,
       count(*) FILTER (online) / count(*) AS online_share,
       sum(offline_last_30_days)::BIGINT AS offline_devices,
       sum(no_reboot_last_30_days)::BIGINT AS no_reboot_devices,
       avg(patch_status_percentage) AS mean_patch_percentage
FROM archived_devices
WHERE deleted IS NOT TRUE
GROUP BY pulled_at, CUBE (account_uid, os_type)
