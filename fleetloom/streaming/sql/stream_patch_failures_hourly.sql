SELECT to_timestamp(floor(date_s / 3600) * 3600) AS hour_start, patch_uid, count(*) AS events,
       count(*) FILTER (success) AS succeeded, count(*) FILTER (NOT success) AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate
FROM first_patch_deliveries
GROUP BY 1, 2
