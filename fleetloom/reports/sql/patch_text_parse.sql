SELECT id, patch_title, kb_id, hresult, update_source, message_text
FROM newest_events
WHERE category = 'patch'
