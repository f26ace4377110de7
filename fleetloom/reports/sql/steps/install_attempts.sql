SELECT device_id, patch_uid, success, activity_date, activity_day
FROM newest_events
WHERE category = 'patch' AND action = 'install' AND activity_date IS NOT NULL
  AND device_id IS NOT NULL AND patch_uid IS NOT NULL AND success IS NOT NULL
