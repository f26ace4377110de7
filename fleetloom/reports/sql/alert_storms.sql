WITH paused AS (
    SELECT *,
           timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY site_uid ORDER BY raised_at) AS lull
    FROM newest_alerts
    WHERE site_uid IS NOT NULL AND raised_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (lull > 600000) OVER (PARTITION BY site_uid ORDER BY raised_at) AS burst
    FROM paused
)
SELECT site_uid, min(raised_at) AS started_at, max(raised_at) AS ended_at, count(*) AS alerts,
       count(DISTINCT device_uid) AS devices,
       count(*) FILTER (alert_class = 'online_offline_status_ctx') AS offline_alerts
FROM numbered
GROUP BY site_uid, burst
HAVING devices >= 3
