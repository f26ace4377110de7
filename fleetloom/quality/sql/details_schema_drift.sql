WITH sound AS (
    SELECT category, pulled_at, doc, count(*) OVER (PARTITION BY category) AS all_events
    FROM newest_events
    WHERE doc IS NOT NULL
)
SELECT category, field.key AS detail_key,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS events, count(*) / max(all_events) AS share,
       min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM sound, json_each(doc) field
GROUP BY 1, 2, 3
