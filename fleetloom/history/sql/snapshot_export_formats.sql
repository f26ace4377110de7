SELECT DISTINCT unnest(['parquet', 'csv', 'json']) AS file_type, uid, pulled_at, id,
       nullif(site_name, '') AS site_name,
       nullif(hostname, '') AS hostname,
       nullif(description, '') AS description,
       nullif(last_logged_in_user, '') AS last_logged_in_user,
       online, patch_management.patches_installed
FROM device_snapshots
