WITH starts AS (
    SELECT site_uid, hour(timezone(zones.name, install_start)) AS local_hour
    FROM newest_events e
    JOIN newest_devices d ON d.uid = e.device_uid
    LEFT JOIN pg_timezone_names() zones ON zones.name = local_timezone AND zones.name LIKE '%/%'
    WHERE e.category = 'patch' AND install_start IS NOT NULL
)
SELECT site_uid, count(*) AS events,
       count(*) FILTER (local_hour NOT BETWEEN 5 AND 22) AS in_window,
       count(*) FILTER (local_hour BETWEEN 5 AND 22) AS out_of_window,
       count(*) FILTER (local_hour IS NULL) AS unknown_zone
FROM starts
GROUP BY site_uid
