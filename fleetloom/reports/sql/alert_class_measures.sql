WITH classed AS (
    SELECT alert_uid, alert_class,
           if(alert_class = 'perf_disk_usage_ctx', doc, NULL) AS disk,
           if(alert_class = 'perf_resource_usage_ctx', doc, NULL) AS resource,
           if(alert_class = 'srvc_status_ctx', doc, NULL) AS service,
           if(alert_class = 'comp_script_ctx', samples, NULL) AS script
    FROM newest_alerts
)
SELECT alert_uid, alert_class,
       nullif(regexp_extract($text(disk, '/diskName'), '[A-Z]'), '') AS disk_name,
       $number(disk, '/totalVolume') AS total_volume,
       $number(disk, '/freeSpace') AS free_space,
       round_even(10000 * free_space / nullif(total_volume, 0), 0) / 100 AS percent_remaining,
       $number(resource, '/percentage') AS usage_percentage,
       $text(resource, '/type') AS resource_type,
       $text(service, '/serviceName') AS service_name,
       if(alert_class = 'online_offline_status_ctx', 'OFFLINE', $text(service, '/status'))
           AS status,
       len(json_keys(script))::INT AS sample_count,
       script::VARCHAR AS samples
FROM classed
