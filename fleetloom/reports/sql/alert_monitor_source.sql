WITH said AS (
    SELECT alert_uid,
           first(content ORDER BY place) FILTER (lower(key) = 'status') AS st,
           first(content ORDER BY place) FILTER (lower(key) = 'alert') AS al
    FROM sample_fields
    GROUP BY alert_uid
),
facts AS (
    SELECT *, replace(replace(lower($text(doc, '/serviceName')), 'service', ''), ' ', '') AS service
    FROM newest_alerts
    LEFT JOIN said USING (alert_uid)
)
SELECT alert_uid,
       CASE WHEN alert_class = 'online_offline_status_ctx' THEN 'Offline Alert'
            WHEN alert_class = 'perf_disk_usage_ctx' THEN 'Disk Usage High'
            WHEN alert_class = 'perf_resource_usage_ctx' THEN 'CPU High'
            WHEN regexp_matches(doc, '[^\pL\pN_]Sophos[^\pL\pN_]') THEN 'Sophos Automation Failed'
            WHEN lower($text(doc, '/status')) = 'stopped' AND service IS NOT NULL
                THEN upper(service[1]) || service[2:] || ' Stopped'
            WHEN st = 'Manual Maintenance' THEN 'Backup Failed'
            WHEN st = 'Domain Zone DISABLED!'
                OR regexp_full_match(al, '((private|public|domain)\s)+profile\sis\sdisabled')
                THEN 'Windows Firewall Disabled'
            WHEN st ILIKE '%webremote%' THEN 'WebRemote Error'
            WHEN regexp_matches(doc, '(?i)[^\pL\pN_]rmm[^\pL\pN_]') OR al = 'Healthy'
                OR st = 'Atera Agent is not running.'
                OR al = 'Unsupported OS. Requires Server 2012 and up or Windows 8.1 and up.'
                THEN 'Competitor RMM Found'
            WHEN al ILIKE '%opendns%' THEN 'OpenDNS Automation Failed'
            WHEN st ILIKE '%wsus%' THEN 'WSUS Misconfigured' END AS monitor_source
FROM facts
