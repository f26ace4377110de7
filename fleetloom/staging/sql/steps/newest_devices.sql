SELECT * FROM archived_devices QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY uid)
