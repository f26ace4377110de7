WITH counts(job_name, row_count) AS (
    SELECT 'stage_account', count(*) FROM stage_account
    UNION ALL SELECT 'stage_sites', count(*) FROM stage_sites
    UNION ALL SELECT 'stage_variables', count(*) FROM stage_variables
    UNION ALL SELECT 'stage_devices', count(*) FROM paged_devices
    UNION ALL SELECT 'stage_patch_activity', count(*) FROM stage_patch_activity
    UNION ALL SELECT 'stage_job_activity', count(*) FROM stage_job_activity
    UNION ALL SELECT 'stage_alerts', count(*) FROM stage_alerts
    UNION ALL SELECT 'stage_os_lifecycle', count(*) FROM stage_os_lifecycle
    UNION ALL SELECT 'stage_hardware_assets', count(*) FROM stage_hardware_assets
    UNION ALL SELECT 'mart_devices', count(*) FROM mart_devices
    UNION ALL SELECT 'mart_patch_events', count(*) FROM mart_patch_events
)
SELECT job_name, if(job_name LIKE 'mart%', 'mart', 'staging') AS layer, 200 AS status_code,
       row_count, 'Success' AS message
FROM counts
