WITH named AS (SELECT * FROM tidy_devices WHERE uid IS NOT NULL),
complete AS (
    SELECT account_uid, pulled_at
    FROM (
        SELECT *, max(page_no) OVER (PARTITION BY account_uid, pulled_at) AS last_page
        FROM responses WHERE source = 'device_pages'
    )
    GROUP BY account_uid, pulled_at
    HAVING count(doc) = count(*)
       AND list_sort(list(DISTINCT page_no)) = range(max(page_no) + 1)
       AND count(next_url) FILTER (page_no = last_page) = 0
),
accepted AS (
    SELECT *
    FROM named
    WHERE page_id IS NULL OR (account_uid, pulled_at) IN (SELECT (account_uid, pulled_at) FROM complete)
    QUALIFY rank() OVER (PARTITION BY account_uid ORDER BY pulled_at DESC, page_id IS NULL) = 1
),
last_listed AS (
    SELECT account_uid, max(pulled_at) AS listed_at FROM device_pages GROUP BY account_uid
),
ends AS (
    SELECT os_build, is_server, release_info, os_release_edition, os_is_lts, min(eol_date) AS eol_date
    FROM stage_os_lifecycle GROUP BY ALL
)
SELECT account_uid, pulled_at, coalesce(listed_at > pulled_at, false) AS is_stale,
       id, uid, hostname, site_name, category, cloud_category, cloud_type, os_name, os_type,
       os_build, eol_date, eol_date IS NULL OR eol_date <= DATE '2025-07-01' AS is_eol,
       os_is_lts, is_server, os_release_edition, release_info, last_reboot,
       no_reboot_last_30_days, offline_last_30_days, no_audit_last_30_days, online,
       adjusted_last_seen, last_audit_date, creation_date, local_timezone, web_remote_url,
       patches_approved_pending, patches_installed, patch_status, patch_status_percentage
FROM accepted
LEFT JOIN last_listed USING (account_uid)
LEFT JOIN ends USING (os_build, is_server, release_info, os_release_edition, os_is_lts)
QUALIFY row_number() OVER (PARTITION BY account_uid, uid ORDER BY page_id DESC, item_no DESC) = 1
