SELECT uid, account_uid, site_uid, hostname, adjusted_last_seen,
       (epoch_us(pulled_at) - epoch_us(adjusted_last_seen)) // 86400000000 AS days_silent
FROM newest_devices d
WHERE deleted IS NOT TRUE AND offline_last_30_days = 1
  AND pulled_at = (SELECT max(pulled_at) FROM device_snapshots WHERE account_uid = d.account_uid)
  AND NOT EXISTS (
      FROM parsed_activity
      WHERE device_id = d.id AND activity_date >= d.pulled_at - INTERVAL 720 HOUR
  )
  AND NOT EXISTS (
      FROM parsed_alerts WHERE device_uid = d.uid AND raised_at >= d.pulled_at - INTERVAL 720 HOUR
  )
