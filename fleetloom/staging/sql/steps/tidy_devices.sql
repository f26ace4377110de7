SELECT * REPLACE (
    nullif(nullif(uid, ''), 'null') AS uid,
    nullif(nullif(site_uid, ''), 'null') AS site_uid,
    nullif(nullif(site_name, ''), 'null') AS site_name,
    nullif(nullif(operating_system, ''), 'null') AS operating_system,
    nullif(nullif(web_remote_url, ''), 'null') AS web_remote_url,
    nullif(nullif(category, ''), 'null') AS category,
    nullif(nullif(type, ''), 'null') AS type,
    nullif(nullif(local_timezone, ''), 'null') AS local_timezone
)
FROM derived_devices
