SELECT *
FROM parsed_alerts
QUALIFY 1 = row_number() OVER (
    PARTITION BY alert_uid ORDER BY pulled_at DESC, feed DESC, page_no DESC
)
