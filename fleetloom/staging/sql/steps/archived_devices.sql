SELECT * FROM derived_devices WHERE page_id IS NULL
