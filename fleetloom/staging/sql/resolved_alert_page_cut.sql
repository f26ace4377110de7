WITH listed AS (
    SELECT account_uid, pulled_at, page_no, count(DISTINCT alert_uid) AS alerts,
           date_trunc('second', max(raised_at)) AS newest_alert
    FROM parsed_alerts
    WHERE feed = 'resolved'
    GROUP BY ALL
)
SELECT *,
       NOT EXISTS (
           FROM listed stop
           WHERE stop.account_uid = page.account_uid AND stop.pulled_at = page.pulled_at
             AND stop.page_no BETWEEN 1 AND page.page_no
             AND stop.newest_alert < stop.pulled_at - INTERVAL 120 HOUR
       ) AS kept
FROM listed page
