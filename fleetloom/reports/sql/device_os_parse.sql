SELECT uid, pulled_at, os_name, os_build, os_type, os_release_edition, os_is_lts, release_info
FROM archived_devices
