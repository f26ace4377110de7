SELECT alert_uid, priority, resolved, coalesce(resolved_by, 'UKNOWN') AS resolved_by,
       date_trunc('second', resolved_at) AS resolved_on, muted, ticket_number, raised_at,
       coalesce(autoresolve_mins, 0) AS autoresolve_mins, sends_emails, creates_ticket,
       alert_class, date_trunc('second', last_triggered) AS last_triggered, monitor_source,
       device_uid, device_name, site_uid, site_name,
       nullif(regexp_replace(diagnostics, '[\n\r]', ' ', 'g')[:500], '') AS diagnostics
FROM newest_alerts
JOIN alert_monitor_source USING (alert_uid)
