WITH timed AS (
    SELECT nullif(priority, 'nan') AS priority, alert_class, resolved,
           if(resolved AND resolved_at >= raised_at,
              (epoch_ms(resolved_at) - epoch_ms(raised_at)) / 60000, NULL) AS minutes
    FROM newest_alerts
)
SELECT priority, alert_class, count(*) AS alerts, count(*) FILTER (resolved) AS resolved_alerts,
       count(minutes) AS timed_alerts, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM timed
GROUP BY ALL
