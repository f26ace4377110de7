WITH tried AS (
    SELECT patch_uid, min(activity_day) FILTER (success) AS day,
           count(*) OVER (PARTITION BY patch_uid) AS all_devices
    FROM install_attempts
    GROUP BY patch_uid, device_id
)
SELECT patch_uid, day, count(*) AS new_devices,
       (sum(count(*)) OVER (PARTITION BY patch_uid ORDER BY day))::BIGINT AS patched_devices,
       patched_devices / all_devices AS coverage
FROM tried
WHERE day IS NOT NULL
GROUP BY patch_uid, day, all_devices
