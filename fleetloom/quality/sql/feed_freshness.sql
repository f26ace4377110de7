WITH landed AS (
    SELECT source, account_uid, pulled_at, doc FROM responses
    UNION ALL
    SELECT 'account_pages', account_uid, pulled_at, if(http_status = 200, $object(body), NULL)
    FROM account_pages
    UNION ALL SELECT 'alert_feed', account_uid, pulled_at, '{}' FROM alert_feed
    UNION ALL SELECT 'asset_exports', account_uid, pulled_at, '{}' FROM asset_exports
    UNION ALL SELECT 'activity_logs', NULL, pulled_at, '{}' FROM activity_logs
    UNION ALL SELECT 'lifecycle_feeds', NULL, pulled_at, '{}' FROM lifecycle_feeds
),
judged AS (
    SELECT source, account_uid, pulled_at, count(doc) = count(*) AS sound FROM landed GROUP BY ALL
    UNION ALL BY NAME
    SELECT unnest(['device_pages', 'site_pages', 'variable_pages', 'account_pages', 'alert_feed',
                   'asset_exports']) AS source, account_uid
    FROM landed WHERE account_uid IS NOT NULL
    UNION ALL BY NAME
    SELECT unnest(['activity_logs', 'lifecycle_feeds']) AS source
)
SELECT source, account_uid, count(pulled_at) AS pulls, count(*) FILTER (sound) AS sound_pulls,
       max(pulled_at) AS last_pull, max(pulled_at) FILTER (sound) AS last_sound_pull,
       ((SELECT epoch(max(pulled_at)) FROM landed) - epoch(last_sound_pull)) / 3600 AS hours_behind
FROM judged
GROUP BY source, account_uid
