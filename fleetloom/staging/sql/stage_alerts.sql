SELECT alert_uid, pulled_at, feed, page_no, account_uid,
       nullif(priority, 'nan') AS priority,
       nullif(diagnostics, 'nan') AS diagnostics,
       resolved,
       nullif(resolved_by, 'nan') AS resolved_by,
       resolved_at AS resolved_on, muted,
       nullif(ticket_number, 'nan') AS ticket_number,
       raised_at, autoresolve_mins,
       nullif(device_uid, 'nan') AS device_uid,
       upper(device_name) AS hostname,
       nullif(site_uid, 'nan') AS site_uid,
       nullif(site_name, 'nan') AS site_name,
       creates_ticket, sends_emails,
       nullif(alert_class, 'nan') AS alert_class,
       last_triggered,
       to_json(coalesce(response_actions, [{
           action_time: 0, action_type: NULL, description: NULL,
           action_reference: NULL, action_reference_int: NULL
       }]))::VARCHAR AS response_actions
FROM parsed_alerts
LEFT JOIN resolved_alert_page_cut USING (account_uid, pulled_at, page_no)
WHERE feed = 'open' OR feed = 'resolved' AND kept
