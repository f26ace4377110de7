SELECT id, pulled_at, activity_date, device_uid, success, install_start, install_end, patch_title,
       kb_id, hresult, update_source, message_text
FROM parsed_activity
WHERE category = 'patch'
