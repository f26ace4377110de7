SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, hresult))::INT
           AS error_rank,
       hresult, count(*) AS failures, count(DISTINCT device_id) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM newest_events
WHERE category = 'patch' AND NOT success AND site_id IS NOT NULL AND hresult IS NOT NULL
GROUP BY site_id, hresult
QUALIFY error_rank <= 3
