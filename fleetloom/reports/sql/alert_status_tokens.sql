WITH tokens AS (
    SELECT alert_uid, place, unnest([1, 2]) AS part, unnest([key, content]) AS token
    FROM sample_fields
),
joined AS (
    SELECT alert_uid, string_agg(lower($strip(token)), ' - ' ORDER BY place, part) AS line
    FROM tokens
    WHERE regexp_full_match(token, '[\pL\pN_\s\pZ.,-]+') AND token NOT IN ('status', 'alert')
    GROUP BY alert_uid
)
SELECT alert_uid, coalesce(line, '') AS status_text
FROM newest_alerts
LEFT JOIN joined USING (alert_uid)
WHERE samples IS NOT NULL
