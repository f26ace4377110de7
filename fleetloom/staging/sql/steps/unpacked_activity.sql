WITH recent AS (
    SELECT DISTINCT ON (id, pulled_at) *,
           $integer(doc, '/patch_activity.run_date') AS run_ms,
           $integer(doc, '/patch_update.start_date') AS start_ms,
           $integer(doc, '/patch_update.end_date') AS end_ms,
           $text(doc, '/patch_activity.info') AS info
    FROM parsed_activity
    WHERE on_time
)
SELECT id, pulled_at, category, action, activity_date, site_id, device_id, hostname, user_id,
       user_info.user_name, has_std_out, has_std_err,
       $text(doc, '/entity') AS entity,
       $text(doc, '/uid') AS uid,
       $text(doc, '/site.name') AS site_name,
       upper($text(doc, '/device.hostname')) AS device_hostname,
       device_uid,
       $text(doc, '/event.action') AS event_action,
       $text(doc, '/event.category') AS event_category,
       $text(doc, '/source.forwarded_ip') AS source_forwarded_ip,
       $text(doc, '/patch_activity.action') AS patch_activity_action,
       $flag(doc, '/patch_activity.from_cache') AS patch_activity_from_cache,
       install_start AS patch_activity_patch_install_start,
       install_end AS patch_activity_patch_install_end,
       patch_uid AS patch_activity_patch_uid,
       $text(doc, '/patch_activity.policy_uid') AS patch_activity_policy_uid,
       $millis(run_ms) AS patch_activity_run_date,
       success AS patch_activity_success,
       if(info != '', string_split(info, chr(10)), []) AS patch_activity_info,
       $integer(doc, '/patch_update.id') AS patch_update_id,
       $text(doc, '/patch_update.uid') AS patch_update_uid,
       title AS patch_update_title,
       $millis(start_ms) AS patch_update_start_date,
       $millis(end_ms) AS patch_update_end_date,
       hresult, patch_title, kb_id, update_source, message_text, job_name, job_status, result
FROM recent
