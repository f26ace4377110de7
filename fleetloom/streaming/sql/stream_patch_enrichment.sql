SELECT e.id, activity_date, device_uid, success, site_uid, os_name, os_build, eol_date,
       coalesce(eol_date <= activity_day, false) AS is_eol
FROM first_patch_deliveries e
JOIN dated_devices d ON d.uid = e.device_uid
