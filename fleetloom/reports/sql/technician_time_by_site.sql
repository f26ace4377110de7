WITH paused AS (
    SELECT site_id, user_id, date_s,
           date_s - lag(date_s) OVER (PARTITION BY site_id, user_id ORDER BY date_s) AS pause
    FROM newest_events
    WHERE category = 'remote' AND activity_date IS NOT NULL
      AND site_id IS NOT NULL AND user_id IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY site_id, user_id ORDER BY date_s)
               AS sitting
    FROM paused
),
summed AS (
    SELECT site_id, user_id, sitting, count(*) AS n, max(date_s) - min(date_s) AS length
    FROM numbered
    GROUP BY ALL
)
SELECT site_id, count(DISTINCT user_id) AS technicians, count(*) AS sittings,
       sum(n)::BIGINT AS events, sum(length)::BIGINT AS total_seconds,
       max(length) AS longest_seconds
FROM summed
GROUP BY site_id
