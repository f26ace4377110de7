WITH delivered AS (
    SELECT id, bool_or(date_s BETWEEN -9214560000 AND 9214646399) AS is_dated
    FROM activity_logs
    WHERE category = 'patch'
    GROUP BY id
),
staged_copies AS (
    SELECT id, device_uid, true AS is_staged FROM stage_patch_activity
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY id)
),
counted AS (
    SELECT e.*, s.device_uid, is_staged,
           (SELECT count(*) FROM paged_devices d WHERE d.uid = s.device_uid) AS device_rows,
           (SELECT count(*) FROM mart_patch_events m WHERE m.activity_id = e.id) AS mart_rows
    FROM delivered e
    LEFT JOIN staged_copies s ON s.id = e.id
)
SELECT id AS activity_id, device_uid, device_rows, mart_rows,
       CASE WHEN NOT is_dated THEN 'undated'
            WHEN is_staged IS NULL THEN 'late'
            WHEN device_uid IS NULL THEN 'no_device_uid'
            WHEN device_rows = 0 THEN 'unknown_device'
            WHEN mart_rows = 0 THEN 'no_lifecycle_row'
            ELSE 'kept' END AS outcome
FROM counted
