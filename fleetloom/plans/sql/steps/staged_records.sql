SELECT 'stage_account' AS job_name, uid AS record_id, pulled_at FROM stage_account
UNION ALL SELECT 'stage_sites', uid, pulled_at FROM stage_sites
UNION ALL SELECT 'stage_variables', id::VARCHAR, pulled_at FROM stage_variables
UNION ALL SELECT 'stage_devices', uid, pulled_at FROM paged_devices
UNION ALL SELECT 'stage_patch_activity', id, pulled_at FROM stage_patch_activity
UNION ALL SELECT 'stage_job_activity', id, pulled_at FROM stage_job_activity
UNION ALL SELECT 'stage_alerts', alert_uid, pulled_at FROM stage_alerts
UNION ALL SELECT 'stage_hardware_assets', id, pulled_at FROM stage_hardware_assets
