SELECT DISTINCT ON (alert_uid, pulled_at, feed, page_no) *,
       unnest(alert_source_info),
       unnest(alert_monitor_info),
       $millis(timestamp_ms) AS raised_at,
       $millis(resolved_on) AS resolved_at,
       $object(alert_context) AS doc,
       $text(doc, '/@class') AS alert_class,
       $integer(doc, '/lastTriggered') AS triggered_ms,
       $millis(triggered_ms) AS last_triggered,
       if(json_type(doc, '/samples') = 'OBJECT', json_extract(doc, '/samples'), NULL) AS samples
FROM alert_feed
