SELECT site_uid, nullif(priority, 'nan') AS priority, count(*) AS open_alerts,
       count(*) FILTER (muted) AS muted_alerts, min(raised_at) AS oldest_raised_at
FROM newest_alerts
WHERE feed = 'open'
GROUP BY 1, 2
