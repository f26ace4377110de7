SELECT id, row_number() OVER (ORDER BY activity_date DESC, id) AS seq, log_entity AS entity,
       category, action, activity_date, site_id, site.name AS site_name, device_id, hostname,
       user_id, user_info.user_name, has_std_out, has_std_err
FROM newest_events
WHERE activity_day BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
  AND log_entity = 'device'
  AND category IN ('job', 'remote', 'device')
  AND action IN ('deployment', 'rerun', 'shell', 'file_transfer', 'move')
