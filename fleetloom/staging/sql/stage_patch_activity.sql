SELECT * EXCLUDE (job_name, job_status, result)
         REPLACE (nullif(device_hostname, '') AS device_hostname)
FROM unpacked_activity
WHERE category = 'patch'
