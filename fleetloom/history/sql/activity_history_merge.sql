SELECT id, category, action, device_id, site_id, activity_date, activity_day,
       first_pulled_at, pulled_at AS last_pulled_at, pull_count
FROM newest_events
JOIN (
    SELECT id, min(pulled_at) AS first_pulled_at, count(DISTINCT pulled_at) AS pull_count
    FROM activity_logs
    GROUP BY id
) USING (id)
