WITH reported AS (
    SELECT DISTINCT ON (account_uid, pulled_at) account_uid, pulled_at,
           $integer(doc, '/devicesStatus/numberOfDevices') AS devices,
           $integer(doc, '/descriptor/deviceLimit') AS device_limit
    FROM account_bodies
    ORDER BY page_id
)
SELECT *, device_limit - devices AS free_seats, devices / nullif(device_limit, 0) AS used_share,
       devices - lag(devices IGNORE NULLS) OVER (PARTITION BY account_uid ORDER BY pulled_at)
           AS growth
FROM reported
