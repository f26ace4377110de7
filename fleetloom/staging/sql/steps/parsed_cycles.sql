SELECT product = 'windows-server' AS is_server, item_no,
       $text(item, '/cycle') AS cycle,
       $text(item, '/releaseLabel') AS release_label,
       $text(item, '/latest') AS os_build,
       $text(item, '/link') AS link,
       $flag(item, '/lts') AS os_is_lts,
       $text(item, '/releaseDate') AS release_text, $date(release_text) AS release_date,
       $text(item, '/support') AS support_text, $date(support_text) AS support_date,
       $text(item, '/eol') AS eol_text, $date(eol_text) AS eol_date,
       nullif(regexp_extract(release_label, '^[^\s\pZ]+'), '') AS release_model,
       nullif(regexp_extract(cycle, '^[\pL\pN_]{4}'), '') AS first_four,
       CASE WHEN regexp_matches(cycle, '^\d\d[A-Z]\d') THEN first_four
            WHEN contains(cycle, '-R2') THEN 'R2'
            ELSE first_four END AS release_version,
       regexp_extract_all(cycle, 'SP\d+')[-1] AS service_pack,
       CASE WHEN release_label ILIKE '%iot%' THEN 'IoT'
            WHEN release_label ILIKE '%(e)%' THEN 'Enterprise'
            WHEN release_label ILIKE '%(w)%' THEN 'Workstation'
            ELSE 'Standard' END AS os_release_edition,
       if(coalesce(release_version, release_model) LIKE 'R2%' AND first_four IS NOT NULL,
          first_four || ' R2', coalesce(release_version, release_model)) AS release_info
FROM feed_items
WHERE product IN ('windows', 'windows-server')
