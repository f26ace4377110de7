WITH owned AS (
    SELECT account_uid, upper(trim(serial, ' ')) AS serial, count(DISTINCT id) AS n,
           min(id) AS asset_id
    FROM stage_hardware_assets
    WHERE id IS NOT NULL
    GROUP BY 1, 2
),
monitored AS (
    SELECT account_uid, upper(trim(serial, ' ')) AS serial, count(*) AS n, min(uid) AS device_uid
    FROM newest_devices
    WHERE deleted IS NOT TRUE
    GROUP BY 1, 2
)
SELECT account_uid, serial, coalesce(owned.n, 0) AS assets, coalesce(monitored.n, 0) AS devices,
       asset_id, device_uid,
       CASE WHEN devices = 0 THEN 'asset_only'
            WHEN assets = 0 THEN 'device_only'
            WHEN assets + devices = 2 THEN 'matched'
            ELSE 'ambiguous' END AS status
FROM owned
FULL JOIN monitored USING (account_uid, serial)
WHERE serial NOT IN ('', 'NULL')
