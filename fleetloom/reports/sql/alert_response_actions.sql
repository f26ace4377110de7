WITH listed AS (
    SELECT alert_uid, raised_at, (generate_subscripts(response_actions, 1) - 1)::INT AS action_no,
           unnest(response_actions) AS response
    FROM newest_alerts
)
SELECT alert_uid, action_no, false AS is_placeholder, $millis(response.action_time) AS action_time,
       epoch_ms(action_time) - epoch_ms(raised_at) AS delay_ms, response.action_type,
       response.description, response.action_reference, response.action_reference_int
FROM listed
UNION ALL BY NAME
SELECT alert_uid, 0 AS action_no, true AS is_placeholder
FROM newest_alerts
WHERE response_actions IS NULL
