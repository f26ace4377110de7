-- Per client: how many devices run an ended release, and how their recent patching went.
WITH devices AS (
    SELECT *
    FROM (
        SELECT *,
               row_number() OVER (
                   PARTITION BY uid ORDER BY pulled_at DESC, page_id DESC, item_no DESC
               ) AS recency
        FROM staged_devices
    )
    WHERE recency = 1 AND uid IS NOT NULL
),
releases AS (
    SELECT os_build, is_server, release_info, os_release_edition, os_is_lts,
           min(eol_date) AS eol_date
    FROM staged_os_lifecycle
    GROUP BY ALL
),
patching AS (
    SELECT device_uid AS uid,
           count(*) AS patch_events,
           count_if(NOT patch_activity_success) AS patch_failures
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS recency
        FROM staged_patch_activity
    )
    WHERE recency = 1
    GROUP BY ALL
)
SELECT site_uid,
       max(site_name) AS site_name,
       count(*) AS devices,
       count_if(eol_date <= :as_of) AS ended_devices,
       count_if(patches_approved_pending = 0) AS fully_patched_devices,
       coalesce(sum(patch_events), 0) AS patch_events,
       coalesce(sum(patch_failures), 0) AS patch_failures
FROM devices
LEFT JOIN releases USING (os_build, is_server, release_info, os_release_edition, os_is_lts)
LEFT JOIN patching USING (uid)
GROUP BY site_uid;
