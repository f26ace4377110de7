SELECT id, pulled_at, category, action, device_id, site_id, activity_date
FROM parsed_activity
WHERE on_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at) = 1
