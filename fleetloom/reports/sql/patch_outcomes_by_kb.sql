SELECT kb_id, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(*) FILTER (success) AS succeeded, count(*) FILTER (NOT success) AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate,
       avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM newest_events
WHERE category = 'patch'
GROUP BY kb_id
