WITH patch_events AS (
    SELECT * FROM stage_patch_activity QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY id)
),
joined AS (
    SELECT e.id AS activity_id, action, activity_date, e.site_name, device_uid, device_hostname,
           os_name, os_type, d.os_build, eol_date,
           coalesce(eol_date <= DATE '2025-07-01', false) AS is_eol,
           r.os_is_lts, local_timezone, last_reboot, type, creation_date, patch_status,
           patch_status_percentage, patches_approved_pending, patch_title, source_forwarded_ip,
           hresult, kb_id, patch_activity_action, patch_activity_success,
           (round((epoch_ms(patch_activity_patch_install_end)
                   - epoch_ms(patch_activity_patch_install_start)) / 6)::BIGINT * 0.0001
           )::DECIMAL(18, 4) AS install_minutes,
           last_audit_date, no_audit_last_30_days, offline_last_30_days, no_reboot_last_30_days,
           [page_id, d.item_no] AS listing
    FROM patch_events e
    JOIN paged_devices d ON d.uid = e.device_uid
    JOIN stage_os_lifecycle r ON r.os_build = d.os_build
),
ordered AS (
    SELECT * EXCLUDE (eol_date, is_eol, os_is_lts), eol_date, os_is_lts, joined AS whole_row
    FROM joined
    ORDER BY ALL NULLS FIRST
)
SELECT * EXCLUDE (listing)
FROM (SELECT row_number() OVER () AS row_id, unnest(whole_row) FROM ordered)
