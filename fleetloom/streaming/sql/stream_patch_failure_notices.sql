SELECT id, activity_date, site_id, device_id, kb_id, hresult, message_text
FROM parsed_activity
WHERE category = 'patch' AND on_time AND NOT success
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at) = 1
