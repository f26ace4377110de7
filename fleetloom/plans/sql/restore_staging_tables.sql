WITH snapshot_records AS (
    SELECT * FROM staged_records
    UNION ALL
    SELECT 'stage_devices', uid, pulled_at FROM archived_devices
    WHERE pulled_at NOT IN (SELECT pulled_at FROM paged_devices)
),
restored AS (
    SELECT * FROM snapshot_records
    WHERE pulled_at <= TIMESTAMPTZ '2025-06-27 12:00:00+00'
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY job_name)
)
SELECT job_name, record_id, pulled_at, count(*) AS row_count FROM restored GROUP BY ALL
