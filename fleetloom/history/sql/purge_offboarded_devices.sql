WITH offboarded AS (
    SELECT id, uid
    FROM device_snapshots
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY uid)
        AND (deleted OR pulled_at < max(pulled_at) OVER (PARTITION BY account_uid) - INTERVAL 720 HOUR)
),
judged AS (
    SELECT 'device_snapshots' AS source, pulled_at, uid IN (SELECT uid FROM offboarded) AS goes
    FROM device_snapshots
    UNION ALL
    SELECT 'activity_logs', pulled_at, id IN (
        SELECT id FROM parsed_activity
        WHERE device_id IN (SELECT id FROM offboarded) OR device_uid IN (SELECT uid FROM offboarded)
    )
    FROM activity_logs
    UNION ALL
    SELECT 'alert_feed', pulled_at, alert_uid IN (
        SELECT alert_uid FROM alert_feed
        WHERE alert_source_info.device_uid IN (SELECT uid FROM offboarded)
    )
    FROM alert_feed
)
SELECT source, pulled_at, count(*) AS rows_before, count(*) FILTER (goes) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM judged
GROUP BY source, pulled_at
