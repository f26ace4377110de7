WITH pairs AS (
    SELECT id, patch_uid, epoch_ms(raised_at) - epoch_ms(activity_date) AS delay
    FROM newest_events e
    LEFT JOIN newest_alerts a USING (device_uid)
    WHERE category = 'patch' AND action = 'install' AND success AND activity_date IS NOT NULL
      AND e.device_uid IS NOT NULL AND patch_uid IS NOT NULL
)
SELECT patch_uid, count(DISTINCT id) AS installs,
       count(*) FILTER (delay BETWEEN -86400000 AND -1) AS alerts_before,
       count(*) FILTER (delay BETWEEN 1 AND 86400000) AS alerts_after,
       count(DISTINCT id) FILTER (delay BETWEEN 1 AND 86400000) AS installs_with_alert
FROM pairs
GROUP BY patch_uid
