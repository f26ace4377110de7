WITH spans AS (
    SELECT account_uid, $utc(raised_at)::DATE AS opens,
           if(resolved, if(resolved_at >= raised_at, $utc(resolved_at)::DATE, opens), NULL)
               AS closes
    FROM newest_alerts
    WHERE raised_at IS NOT NULL
),
bounds AS (
    SELECT account_uid, min(opens) AS first_day, max(coalesce(closes, opens)) AS last_day
    FROM spans
    GROUP BY account_uid
),
calendar AS (
    SELECT account_uid, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM bounds
)
SELECT account_uid, day, count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open_at_end
FROM calendar
JOIN spans USING (account_uid)
GROUP BY ALL
