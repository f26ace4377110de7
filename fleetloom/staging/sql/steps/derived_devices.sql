WITH prepared AS (
    SELECT *,
           coalesce(operating_system, '') AS os,
           lower(os) AS lower_os,
           regexp_extract(os, '(.*)[\s\pZ](\p{Nd}+\.\p{Nd}+\.\p{Nd}+)', ['name', 'build']) AS parts,
           regexp_extract(
               os, '^([\pL\pN_]{5,}[\s\pZ])+([\p{Nd}A-Z.]{1,4}[\s\pZ]?(R2)?)', 2
           ) AS release_text,
           regexp_replace(raw_antivirus_status, '([A-Z])', ' \1', 'g') AS antivirus_words,
           regexp_replace(raw_patch_status, '([A-Z])', ' \1', 'g') AS patch_words,
           patches_installed::HUGEINT + patches_approved_pending AS approved
    FROM raw_devices
)
SELECT *,
       nullif(upper(raw_hostname), '') AS hostname,
       if(regexp_matches(hostname, '^((EC2AMAZ|WSAMZN)([^\pL\pN_]|$)|IP-[\pL\pN_])'), 'AWS', NULL)
           AS cloud_category,
       if(cloud_category = 'AWS', 'Workspace', NULL) AS cloud_type,
       coalesce(category ILIKE '%server%', false) AS is_server,
       nullif(nullif($strip(antivirus_words), ''), 'null') AS antivirus_status,
       nullif(nullif($strip(patch_words), ''), 'null') AS patch_status,
       $millis(seen_ms) AS last_seen,
       $millis(reboot_ms) AS last_reboot,
       $millis(audit_ms) AS last_audit_date,
       $millis(creation_ms) AS creation_date,
       if(online, date_trunc('second', pulled_at), last_seen) AS adjusted_last_seen,
       if(last_audit_date < pulled_at - INTERVAL 720 HOUR, 1, 0) AS no_audit_last_30_days,
       if(adjusted_last_seen < pulled_at - INTERVAL 720 HOUR, 1, 0) AS offline_last_30_days,
       if(last_reboot < pulled_at - INTERVAL 720 HOUR, 1, 0) AS no_reboot_last_30_days,
       if(approved = 0, 0, round_even(10000 * patches_installed::DOUBLE / approved, 0) / 100)
           AS patch_status_percentage,
       nullif(parts.build, '') AS os_build,
       if(os_build IS NULL, NULL, parts.name) AS os_name,
       CASE WHEN lower_os LIKE '%windows%' THEN 'Microsoft'
            WHEN lower_os LIKE '%linux%' THEN 'Linux'
            WHEN lower_os LIKE '%mac%' THEN 'MacOS'
            ELSE 'Unknown' END AS os_type,
       CASE WHEN os_type != 'Microsoft' THEN NULL
            WHEN regexp_matches(lower_os, ' (pro|home|workstations|business)') THEN 'Workstation'
            WHEN lower_os LIKE '%enterprise%' THEN 'Enterprise'
            WHEN lower_os LIKE '%iot%' THEN 'IoT'
            ELSE 'Standard' END AS os_release_edition,
       lower_os LIKE '% lts%' AS os_is_lts,
       nullif($strip(release_text), '') AS release_info
FROM prepared
