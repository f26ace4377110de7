SELECT pulled_at,
       strftime($utc(pulled_at), 'rmm/devices/api/%Y/%m/%d/api_%Y_%m_%d_%H%M%S_rmm_devices.parquet')
           AS snapshot_path,
       count(*) AS row_count,
       count(*) FILTER (os_type = 'Microsoft') AS windows_devices,
       count(*) FILTER (offline_last_30_days = 1) AS offline_devices
FROM archived_devices
GROUP BY pulled_at
