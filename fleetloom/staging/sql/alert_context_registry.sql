WITH context_keys AS (
    SELECT unnest(json_keys(doc)) AS context_key, pulled_at
    FROM parsed_alerts
    SEMI JOIN stage_alerts USING (alert_uid, pulled_at, feed, page_no)
)
SELECT context_key,
       if(context_key = '@class', 'alert_context_class', lower(regexp_replace(regexp_replace(
           'alert_context_' || upper(context_key[1]) || context_key[2:],
           '([^A-Z])([A-Z])', '\1_\2', 'g'
       ), '_+', '_', 'g'))) AS column_name,
       CASE WHEN column_name = 'alert_context_last_triggered' THEN 'timestamp'
            WHEN column_name IN ('alert_context_total_volume', 'alert_context_free_space',
                                 'alert_context_percentage') THEN 'double'
            ELSE 'string' END AS column_type,
       min(pulled_at) AS first_pulled_at
FROM context_keys
GROUP BY context_key
