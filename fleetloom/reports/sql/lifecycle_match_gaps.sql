WITH probed AS (
    SELECT d.operating_system, d.is_server, d.site_uid, d.uid,
           CASE WHEN count(r.os_build) = 0 THEN 'os_build'
                WHEN NOT bool_or(r.is_server = d.is_server) THEN 'is_server'
                WHEN bool_or(r.is_server = d.is_server AND r.release_info = d.release_info)
                     IS NOT TRUE THEN 'release_info'
                WHEN bool_or(r.is_server = d.is_server AND r.release_info = d.release_info
                             AND r.os_release_edition = d.os_release_edition)
                     IS NOT TRUE THEN 'os_release_edition'
                WHEN bool_or(r.is_server = d.is_server AND r.release_info = d.release_info
                             AND r.os_release_edition = d.os_release_edition
                             AND r.os_is_lts = d.os_is_lts)
                     IS NOT TRUE THEN 'os_is_lts' END AS failed_key
    FROM newest_devices d
    LEFT JOIN stage_os_lifecycle r ON r.os_build = d.os_build
    WHERE os_type = 'Microsoft'
    GROUP BY 1, 2, 3, 4
)
SELECT operating_system, is_server, failed_key, count(*) AS devices,
       count(DISTINCT site_uid) AS sites
FROM probed
WHERE failed_key IS NOT NULL
GROUP BY ALL
