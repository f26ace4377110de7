WITH prepared AS (
    SELECT * EXCLUDE (entity, hostname),
           lower(entity) AS log_entity,
           nullif(upper(hostname), '') AS hostname,
           try(date_s * 1000) AS date_ms,
           $object(details) AS doc,
           $integer(doc, '/patch_activity.patch_install_start') AS install_start_ms,
           $integer(doc, '/patch_activity.patch_install_end') AS install_end_ms,
           $text(doc, '/patch_update.title') AS title,
           $text(doc, '/patch_activity.result') AS result
    FROM activity_logs
)
SELECT *,
       site.id AS site_id,
       user_info.id AS user_id,
       $millis(date_ms) AS activity_date,
       $utc(activity_date)::DATE AS activity_day,
       activity_date >= pulled_at - to_hours(
           24 * CASE category WHEN 'job' THEN 45 WHEN 'patch' THEN 3 ELSE 1 END
       ) AS on_time,
       $text(doc, '/device.uid') AS device_uid,
       $text(doc, '/patch_activity.patch_uid') AS patch_uid,
       $flag(doc, '/patch_activity.success') AS success,
       $text(doc, '/job.name') AS job_name,
       $text(doc, '/job.status') AS job_status,
       $millis(install_start_ms) AS install_start,
       $millis(install_end_ms) AS install_end,
       if(install_end >= install_start, epoch_ms(install_end) - epoch_ms(install_start), NULL)
           / 60000 AS minutes,
       regexp_extract_all(title, '([^''(]+)[\s\pZ]', 1)[1] AS patch_title,
       regexp_extract_all(title, '.*\((KB\p{Nd}+)\)', 1)[1] AS kb_id,
       regexp_extract_all(result, 'HResult[\s\pZ]+:[\s\pZ](0x[\pL\pN_]+)', 1)[1] AS hresult,
       regexp_extract_all(result, 'Update Source[\s\pZ]+:[\s\pZ]([\pL\pN_]+)', 1)[1]
           AS update_source,
       regexp_extract_all(result, 'Message Text[\s\pZ]+:[\s\pZ](.*)', 1)[1] AS message_text
FROM prepared
