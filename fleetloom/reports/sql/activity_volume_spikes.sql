WITH daily AS (
    SELECT site_id, activity_day AS day, count(*) AS events,
           min(activity_day) OVER (PARTITION BY site_id) AS first_day
    FROM newest_events
    WHERE site_id IS NOT NULL AND activity_day IS NOT NULL
    GROUP BY site_id, activity_day
),
fortnights AS (
    SELECT *, day - unnest(range(1, 15))::INT AS earlier FROM daily WHERE day >= first_day + 14
),
counts AS (
    SELECT f.site_id, f.day, f.events, coalesce(b.events, 0) AS n
    FROM fortnights f
    LEFT JOIN daily b ON b.site_id = f.site_id AND b.day = f.earlier
)
SELECT site_id, day, events, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_sd,
       events >= 10 AND 14 * events - sum(n) > 3 * sqrt(14 * sum(n * n) - sum(n) * sum(n))
           AS is_spike
FROM counts
GROUP BY site_id, day, events
