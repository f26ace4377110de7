SELECT site_uid,
       CASE WHEN eol_date IS NULL THEN 'unknown'
            WHEN eol_date <= DATE '2025-07-01' THEN 'ended'
            WHEN eol_date <= DATE '2025-07-01' + 90 THEN 'within_90_days'
            WHEN eol_date <= DATE '2025-07-01' + 365 THEN 'within_365_days'
            ELSE 'later' END AS band,
       count(*) AS devices, count(*) FILTER (is_server) AS servers, min(eol_date) AS earliest_eol
FROM dated_devices
WHERE deleted IS NOT TRUE AND os_type = 'Microsoft'
GROUP BY 1, 2
