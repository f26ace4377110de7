SELECT site_uid, os_number, ended_release, support_date, count(*) AS devices,
       DATE '2025-07-08' AS upgrades_start,
       'Support for Windows ' || os_number || ', release ' || ended_release || ', ended on '
       || strftime(support_date, '%B %-d')
       || CASE WHEN day(support_date) IN (1, 21, 31) THEN 'st'
               WHEN day(support_date) IN (2, 22) THEN 'nd'
               WHEN day(support_date) IN (3, 23) THEN 'rd'
               ELSE 'th' END
       || strftime(support_date, ', %Y. ') || devices || ' of your computers still '
       || if(devices = 1, 'runs', 'run')
       || ' it or an older release. We will start upgrading on July 8th, 2025.' AS notice
FROM advisory_affected_devices
JOIN (SELECT uid, release_info AS os_number FROM newest_devices) USING (uid)
GROUP BY site_uid, os_number, ended_release, support_date
