WITH counted AS (
    SELECT *,
           count(*) FILTER (success) OVER (PARTITION BY device_id ORDER BY date_s, id) AS successes,
           count(*) FILTER (success) OVER (PARTITION BY device_id) AS all_successes
    FROM first_patch_deliveries
    WHERE device_id IS NOT NULL
)
SELECT first(id ORDER BY date_s, id) AS first_event_id, device_id, min(activity_date) AS started_at,
       max(activity_date) AS ended_at, count(*) AS failures, successes < all_successes AS recovered
FROM counted
WHERE NOT success
GROUP BY device_id, successes, all_successes
HAVING count(*) >= 3
