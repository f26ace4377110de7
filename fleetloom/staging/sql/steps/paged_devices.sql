SELECT * FROM tidy_devices WHERE page_id IS NOT NULL
