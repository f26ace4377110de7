SELECT alert_uid, feed AS state, priority, ticket_number, resolved_by, device_uid, raised_at,
       resolved_at AS resolved_on, first_pulled_at, pulled_at AS last_pulled_at, open_pulls
FROM newest_alerts
JOIN (
    SELECT alert_uid, min(pulled_at) AS first_pulled_at,
           count(DISTINCT pulled_at) FILTER (feed = 'open') AS open_pulls
    FROM alert_feed
    GROUP BY alert_uid
) USING (alert_uid)
