WITH readings AS (
    SELECT device_uid, raised_at, timestamp_ms,
           $text(doc, '/diskName') AS disk_name,
           $number(doc, '/totalVolume') AS total,
           100 * $number(doc, '/freeSpace') / total AS y,
           (timestamp_ms - max(timestamp_ms) OVER (PARTITION BY device_uid, disk_name)) / 86400000
               AS x
    FROM newest_alerts
    WHERE alert_class = 'perf_disk_usage_ctx' AND raised_at IS NOT NULL AND device_uid IS NOT NULL
      AND disk_name IS NOT NULL AND total > 0 AND y IS NOT NULL
)
SELECT device_uid, disk_name, count(*) AS readings, max(raised_at) AS last_reading_at,
       regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS fitted_percent,
       if(slope_per_day < -0.001, greatest(fitted_percent / -slope_per_day, 0), NULL)
           AS days_to_full
FROM readings
GROUP BY device_uid, disk_name
HAVING count(*) >= 3 AND min(x) <= -1
