WITH marked AS (
    SELECT *,
           min(activity_date) FILTER (success) OVER (PARTITION BY device_id, patch_uid)
               AS first_success_at
    FROM install_attempts
)
SELECT device_id, patch_uid, count(*) AS attempts, min(activity_date) AS first_attempt_at,
       max(activity_date) AS last_attempt_at, first_success_at,
       count(*) FILTER (
           NOT success AND (first_success_at IS NULL OR activity_date < first_success_at)
       ) AS failures_before_success,
       (epoch(first_success_at) - epoch(first_attempt_at))::BIGINT AS seconds_to_success,
       CASE WHEN first_success_at IS NULL THEN 'failing'
            WHEN failures_before_success = 0 THEN 'first_try'
            ELSE 'recovered' END AS outcome
FROM marked
GROUP BY device_id, patch_uid, first_success_at
