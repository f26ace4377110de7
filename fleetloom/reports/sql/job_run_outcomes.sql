SELECT job_name, date_trunc('week', activity_day)::DATE AS week_start, count(*) AS runs,
       count(DISTINCT device_id) AS devices,
       count(*) FILTER (lower(job_status) = 'success') AS succeeded,
       count(*) FILTER (lower(job_status) = 'warning') AS warned,
       count(*) FILTER (lower(job_status) = 'failed') AS failed,
       count(*) FILTER (lower(job_status) = 'expired') AS expired,
       runs - succeeded - warned - failed - expired AS other,
       count(*) FILTER (has_std_err) AS with_std_err
FROM newest_events
WHERE category = 'job' AND activity_date IS NOT NULL
GROUP BY 1, 2
